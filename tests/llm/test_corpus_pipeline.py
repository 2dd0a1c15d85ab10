from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from tests.llm.corpus import EDGE_CASE_TEXTS, add_typos, generate_text, table, words_of
from tests.support import get_file_mtimes, collect_rows
from wardflow.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The email address and date are synthetic.
    clean_texts = [generate_text(seed, 60) for seed in range(30)] + [
        f"{generate_text(30, 60)} jo@example.com May 1, 2020",
        generate_text(31, 5000),
    ]
    texts = [
        *clean_texts,
        clean_texts[0],
        add_typos(clean_texts[1], 1, 1),
        clean_texts[2].upper(),
        *EDGE_CASE_TEXTS,
    ]
    sources = None, "a", "b", "b"
    rows = [
        (i, text, None, sources[i % 4], len(text) if text else None)
        for i, text in enumerate(texts)
    ]
    docs_df = table(spark, [*rows, rows[3]], DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ["kept", "row", "n_replaced", "size", "count", "_checksum"], lit("extra")
        )
    )

    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results[name] = collect_rows(docs_df)
        if name != "packing":
            assert docs_df.dtypes == input_dtypes and {
                row[5:] for row in results[name]
            } == {("extra",) * 6}
    ids = {
        name: sorted(row[0] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert ids["quality_rules"] == sorted([*range(34), 3])
    assert ids["near_duplicates"] == ids["personal_data"] == list(range(32))
    (changed_row,) = set(results["personal_data"]) - set(results["near_duplicates"])
    assert (
        changed_row[0] == 30
        and "jo@example.com" not in changed_row[1]
        and changed_row[4] == len(changed_row[1])
    )
    assert (
        set(results["source_mix"]) <= set(results["personal_data"])
        and max(Counter(ids["source_mix"]).values()) == 3
    )
    mixed_word_counts = Counter()
    packed_word_counts = Counter()
    for doc_id, text, *_ in results["source_mix"]:
        mixed_word_counts[doc_id] += len(words_of(text))
    for doc_id, _, _, length, *_ in results["packing"]:
        packed_word_counts[doc_id] += length
    assert packed_word_counts == mixed_word_counts


def test_run_cleans_up_intermediate_text_copies(spark, tmp_path):
    rows = [(i, generate_text(i % 5, 60), "en", "a", None) for i in range(10)]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    input_mtimes = get_file_mtimes(tmp_path)
    checkpoint_mtimes = get_file_mtimes(checkpoint_dir)
    assert sorted(
        collect_rows(run(spark, str(tmp_path)).select("doc_id", "length"))
    ) == [(i, 60) for i in range(5)]
    new_files = [
        file
        for file in get_file_mtimes(checkpoint_dir).keys() - checkpoint_mtimes.keys()
        if file.suffix == ".parquet"
    ]
    assert new_files and not any(
        "text" in pq.read_schema(file).names for file in new_files
    )
    assert get_file_mtimes(tmp_path) == input_mtimes


def test_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
