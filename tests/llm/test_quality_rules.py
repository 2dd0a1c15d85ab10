from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, words_of
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan
from wardflow.crosscheck import get_reference_sql
from wardflow.llm.jobs import read_table, rule_verdicts
from wardflow.llm.quality_rules import (
    MEASURES,
    RULES,
    Rule,
    apply_rules,
    order_rules,
    run_cascade,
)


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a\n", "A "]), max_size=40).map("".join),
        max_size=4,
    )
)
def test_repeated_ngram_word_count_matches_brute_force(texts):
    expected = []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        expected.append(
            len(
                {
                    i + offset
                    for i, ngram in enumerate(ngrams)
                    if ngram_counts[ngram] > 1
                    for offset in range(8)
                }
            )
        )
    assert (
        list(MEASURES["n_repeat_words"]([text.encode() for text in texts])) == expected
    )


@given(st.lists(st.text("aA \n", max_size=12), max_size=4))
def test_consecutive_duplicate_word_count_matches_brute_force(texts):
    expected = [
        sum(word == previous for previous, word in pairwise(words_of(text)))
        for text in texts
    ]
    assert list(MEASURES["n_echo_words"]([text.encode() for text in texts])) == expected


def test_sample_corpus_matches_sql_and_labels(spark, sample_dir):
    results_df = rule_verdicts(spark, sample_dir)
    assert_matches_sql(results_df, sample_dir, get_reference_sql("text_measures"))
    labelled_df = results_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99


def test_edge_case_rows_match_sql(spark, tmp_path):
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {long_text[:40_000]}",
        "a\n \n \na\r\na\n\n\nb\na",
        generate_text(2, 19),
        generate_text(2, 20),
    ]
    table(spark, [*enumerate(texts), (None, "x"), (3, "one")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        rule_verdicts(spark, str(tmp_path)),
        str(tmp_path),
        get_reference_sql("text_measures"),
    )


def test_each_rule_rejects_matching_text_in_single_pass(spark):
    clean_text = generate_text(3, 40)
    text_by_rule = {
        None: clean_text,
        "too_short": None,
        "repetitive": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", "# "),
        "shouting": clean_text.upper(),
        "numeric": " ".join(map(str, range(1000, 1040))),
        "word_length": clean_text.replace(" ", "x" * 12 + " "),
        "repeated_lines": clean_text + "\nmenu" * 7,
        "stuttering": " ".join(f"{word} {word}" for word in clean_text.split()),
    }
    docs_df = table(
        spark,
        [(1, text, name) for name, text in text_by_rule.items()],
        "doc_id long, text string, note string",
    )
    results_df = apply_rules(
        docs_df.withColumns(dict.fromkeys(["kept", "rejected_by"], lit(0)))
    )
    assert_same_rows(
        results_df.select("note", "rejected_by", "kept"),
        [(name, name, name is None) for name in text_by_rule],
    )
    assert get_executed_plan(results_df.filter("kept")).count("ArrowEvalPython") == 1
    assert apply_rules(table(spark, [])).count() == 0


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    measure_by_rule = {
        "slow": "x",
        "fast": "y",
        "shadowed": "z",
        "free": "y",
        "idle": "w",
    }
    rules = [
        Rule(name, (measure,), np.isnan) for name, measure in measure_by_rule.items()
    ]
    rejection_masks = np.array(
        [
            [i in rows for i in range(100)]
            for rows in (range(60), range(30), range(29), (), ())
        ]
    )
    costs = {"x": 10.0, "y": 1.0, "z": 1.0, "w": 2.0}
    assert [rule.name for rule in order_rules(rules, costs, rejection_masks)] == [
        "fast",
        "free",
        "slow",
        "shadowed",
        "idle",
    ]
    assert order_rules(rules, costs, rejection_masks, paid=["x"])[0].name == "slow"


def test_cascade_short_circuits_on_rejected_texts(monkeypatch):
    measured_texts = []
    monkeypatch.setitem(
        MEASURES,
        "n_repeat_words",
        lambda texts: measured_texts.extend(texts) or [0] * len(texts),
    )
    texts = [b"short", generate_text(4, 30).encode(), b""]
    assert run_cascade(texts, RULES).field("kept").to_pylist() == [False, True, False]
    assert measured_texts == [texts[1]]
