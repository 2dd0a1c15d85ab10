import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, words_of
from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from wardflow.crosscheck import get_reference_sql
from wardflow.llm.class_model import ModelSettings, train_class_model
from wardflow.llm.exchange import (
    FIRST_FREE_CLASS,
    aggregate_class_bigrams,
    run_exchange_clustering,
)
from wardflow.llm.jobs import perplexities
from wardflow.llm.words import TokenizedTexts

WORDS_BY_PART_OF_SPEECH = [
    [f"{part}{i}" for i in range(12)] for part in ("article", "noun", "verb")
]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choice(words) for words in WORDS_BY_PART_OF_SPEECH * 3)
        for _ in range(count)
    ]


def compute_log_likelihood(bigrams, assignments, num_classes):
    counts = aggregate_class_bigrams(bigrams, assignments, num_classes)
    return sum(n * math.log(n) for n in counts.ravel() if n) - 2 * sum(
        n * math.log(n) for n in counts.sum(axis=0) if n
    )


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.3, 3000) % 20
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    assignments = run_exchange_clustering(bigrams, 6, max_sweeps=50)
    for word in range(FIRST_FREE_CLASS, 20):
        for target_class in range(FIRST_FREE_CLASS, 6):
            candidate = np.where(np.arange(20) == word, target_class, assignments)
            assert (
                compute_log_likelihood(bigrams, candidate, 6)
                <= compute_log_likelihood(bigrams, assignments, 6) + 1e-6
            )


def test_learns_parts_of_speech_beyond_seed_words(spark):
    model = train_class_model(
        table(spark, enumerate(generate_sentences(1, 300))),
        ModelSettings(classes=5, seed_words=20),
    )
    class_by_word = dict(collect_rows(model.vocabulary.select("word", "class")))
    learned_classes = [
        {
            class_by_word[word]
            for word in TokenizedTexts([" ".join(words).encode()])
            .hashes()
            .view(np.int64)
        }
        for words in WORDS_BY_PART_OF_SPEECH
    ]
    assert sorted(map(list, learned_classes)) == [[2], [3], [4]]
    (sentence,) = generate_sentences(2, 1)
    scores = (
        model.score(
            table(spark, [(0, sentence), (1, " ".join(sorted(sentence.split())))])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert scores[0].perplexity < 13 and scores[1].perplexity > 100


def test_sample_corpus_matches_sql_and_beats_unigrams_on_held_out_texts(
    spark, sample_dir
):
    scores_df = perplexities(spark, sample_dir)
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    training_ids_sql = (
        f"SELECT unnest({[row.doc_id for row in rows if not row.held_out]}) AS doc_id"
    )
    sql = f"WITH training_ids AS ({training_ids_sql}) SELECT * FROM ({get_reference_sql('unigram_scores')})"
    assert_matches_sql(
        scores_df.drop("held_out", "score", "perplexity"), sample_dir, sql
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_dictionary_and_join_scores_match_on_edge_cases(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *generate_sentences(3, 40), generate_text(1, 30_000)]
        ),
        (None, "one noun1"),
        (3, "one"),
    ]
    train_df = table(spark, rows).withColumns(
        dict.fromkeys(["word", "row", "score", "count"], lit("x"))
    )
    eval_df = table(spark, [*rows, (-1, "never seen noun1 before")])
    dictionary_scores_df, join_scores_df = (
        train_class_model(
            train_df, ModelSettings(classes=6, seed_words=30, dictionary_words=size)
        ).score(eval_df)
        for size in (100_000, 10)
    )
    assert_same_rows(dictionary_scores_df, join_scores_df)

    counts = Counter(
        token for _, text in rows for token in [*words_of(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in collect_rows(eval_df):
        token_counts = [counts[token] for token in [*words_of(text, lower=True), None]]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                counts.total(),
                base_score,
            )
        )
    assert_same_rows(join_scores_df.drop("score", "perplexity"), expected)


def test_next_token_probabilities_sum_to_one_for_every_class(spark):
    model = train_class_model(
        table(spark, enumerate([*generate_sentences(4, 30), "once only"])),
        ModelSettings(classes=70),
    )
    vocabulary = [*collect_rows(model.vocabulary.select("class", "count")), (1, 0)]
    for log_transitions in model.log_steps():
        assert sum(
            (count + 0.5) * 10 ** log_transitions[class_id]
            for class_id, count in vocabulary
        ) == pytest.approx(1)


def test_empty_training_set(spark):
    model = train_class_model(table(spark, []))
    assert_same_rows(
        model.score(table(spark, [(1, "a b")])), [(1, 3, 0, 0, 0.0, 0.0, 1.0)]
    )
    assert model.score(table(spark, [])).count() == 0
