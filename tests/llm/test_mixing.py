from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, table, words_of
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)
from wardflow.llm.jobs import read_table, source_mix, build_default_mix
from wardflow.llm.mixing import mix_sources

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix_summary(summary, docs):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in docs:
        sizes[source] += len(words_of(text))
    targets = compute_reference_targets(sizes)
    expected = [
        (doc_id, len(words_of(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in docs
    ]
    assert_same_rows([row[:4] for row in summary], expected)
    for row in summary:
        assert row.taken in {num_copies * row.size for num_copies in range(4)}
        rows_by_source[row.source].append(row)
    for source, rows in rows_by_source.items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )
        copy_counts = [row.taken // row.size for row in rows if row.size]
        assert not copy_counts or max(copy_counts) - min(copy_counts) <= 1
    assert (
        0
        <= sizes.total() - sum(row.taken for row in summary)
        < max(row.size for row in summary)
    )


def test_sample_corpus_meets_targets_without_python_udfs(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "source"
    )
    summary_df = source_mix(spark, sample_dir)
    assert_valid_mix_summary(summary_df.collect(), collect_rows(docs_df))
    assert_same_rows(summary_df, build_default_mix(docs_df.repartition(7)).account())
    assert "Python" not in get_executed_plan(summary_df)


def test_schedule_follows_weighted_fair_queuing(spark):
    docs_df = table(
        spark, [(i, "w " * (1 + i % 9), "abbbbbbc"[i % 8]) for i in range(2400)], DOCS
    )
    weights_df = table(
        spark, [("a", 3.0), ("b", 1.0), ("c", None), ("absent", 9.0)], WEIGHTS
    )
    schedule = mix_sources(docs_df, weights_df, share=0.4).schedule.collect()
    assert [row.position for row in schedule] == [
        0,
        *accumulate(row.size for row in schedule[:-1]),
    ]
    assert (
        0
        <= 0.4 * sum(1 + i % 9 for i in range(2400)) - sum(row.size for row in schedule)
        < 9
    )
    words_by_source, finish_times = Counter(), []
    for row in schedule:
        words_by_source[row.source] += row.size
        finish_times.append(words_by_source[row.source] / {"a": 3, "b": 1}[row.source])
        assert abs(words_by_source["a"] / 3 - words_by_source["b"]) <= 9
    assert finish_times == sorted(finish_times)
    reseeded_schedule = mix_sources(
        docs_df, weights_df, share=0.4, seed=1
    ).schedule.collect()
    assert [row.doc_id for row in reseeded_schedule[:20]] != [
        row.doc_id for row in schedule[:20]
    ]


def test_edge_case_rows_and_exhausted_sources(spark):
    docs = [(i, text, "Z") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, None, "blank"),
        (21, "a b", "😀"),
    ]
    docs += [(None, "w " * 5, None)] * 30 + [(22, "w " * 7, "none")] * 40
    docs += [(23, "a b c", "\uffff"), (24, "w " * 900, "")]
    colliding_cols_df = table(spark, docs, DOCS).withColumns(
        dict.fromkeys(["size", "content", "row", "position"], lit("x"))
    )
    mix = build_default_mix(colliding_cols_df)
    summary = mix.account().collect()
    assert_valid_mix_summary(summary, docs)
    sampled_df = mix.documents().select("row.*")
    assert sampled_df.columns == colliding_cols_df.columns
    expected = [
        (row.doc_id,)
        for row in summary
        if row.size
        for _ in range(row.taken // row.size)
    ]
    assert_same_rows(sampled_df.select("doc_id"), expected)


def test_sources_spanning_many_partitions_are_capped_iteratively(spark):
    docs = [
        (i, "w " * (1 + 20_000 // (1 + i) ** 2), f"host{i % 700}" if i % 97 else None)
        for i in range(1500)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_valid_mix_summary(
            build_default_mix(table(spark, docs, DOCS)).account().collect(), docs
        )


def test_oversized_budget_and_invalid_weights(spark):
    weights = {
        "a": 0.1,
        "b": 7.0,
        "c": 0.0,
        "d": -1.0,
        "e": float("nan"),
        "f": float("inf"),
    }
    docs_df = table(spark, [(1, "w w", source) for source in weights], DOCS)
    mix = mix_sources(docs_df, table(spark, weights.items(), WEIGHTS), share=10.0)
    expected = [
        (source, 6.0, 6) if source in "ab" else (source, 0.0, 0) for source in weights
    ]
    assert_same_rows(mix.account().select("source", "target", "taken"), expected)


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_empty_or_null_input(spark, docs):
    assert collect_rows(build_default_mix(table(spark, docs, DOCS)).account()) == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(docs)
