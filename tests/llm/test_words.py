from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, get_shingles, table, words_of
from tests.support import assert_same_rows, collect_rows
from wardflow.llm.frames import bounded_sample, add_duplicate_index, word_count
from wardflow.llm.signatures import (
    Similarity,
    symmetric_difference_lower_bound,
    parities,
)
from wardflow.llm.words import TokenizedTexts, slice_by_weight

TEXTS = st.lists(st.text("aAb \n\t\x00é\u00a0", max_size=60), min_size=1, max_size=6)


@given(TEXTS, st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, lower):
    tokenized = TokenizedTexts([text.encode() for text in texts], lower)
    expected = [words_of(text, lower) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_sets_match_reference_and_parity_bound_holds(texts, width):
    shingles, sizes = Similarity(width).shingles([text.encode() for text in texts])
    expected = [get_shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    shingle_sets = np.split(shingles, sizes.cumsum())
    bitmaps = parities(shingles, sizes)
    for a, b in combinations(range(len(texts)), 2):
        assert symmetric_difference_lower_bound(bitmaps[[a]], bitmaps[[b]]) <= len(
            expected[a] ^ expected[b]
        )
        assert len(np.setxor1d(shingle_sets[a], shingle_sets[b])) == len(
            expected[a] ^ expected[b]
        )


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_within_weight_limit(weights):
    batches = [
        weights[row_slice] for row_slice in slice_by_weight(np.array(weights, int), 10)
    ]
    assert sum(batches, []) == weights
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


def test_word_count(spark):
    counts_df = table(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", word_count("text")
    )
    assert_same_rows(
        counts_df, enumerate(len(words_of(text)) for text in EDGE_CASE_TEXTS)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sorted(
            collect_rows(
                bounded_sample(spark.range(0, 5000, 1, num_partitions), 40, "id")
            )
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_duplicate_index_is_contiguous_for_large_groups(spark):
    indexed_df = add_duplicate_index(
        spark.range(70_000).selectExpr("cast(NULL AS string) AS same"), "repeat"
    )
    assert indexed_df.selectExpr(
        "count(*)", "count(DISTINCT repeat)", "max(repeat)"
    ).first() == (70_000, 70_000, 69_999)
