from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_typos,
    generate_text,
    get_shingles,
    table,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)
from wardflow.llm import frames
from wardflow.llm.components import find_connected_components
from wardflow.llm.jobs import near_duplicate_classes, read_table
from wardflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wardflow.llm.signatures import Similarity


def find_duplicates_brute_force(docs, width):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in docs]
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    for (left_id, left), (right_id, right) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        if 0.7 < len(left) / len(right) < 1.4 and 9 * len(left & right) >= 4 * (
            len(left) + len(right)
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize(
    "index",
    [Similarity(), Similarity(bits=1, chunks=4, chunk_symbols=12, chunk_errors=2)],
)
def test_signatures_within_radius_always_share_a_key(index):
    rng = np.random.default_rng(0)
    num_symbols = index.chunks * index.chunk_symbols
    left = rng.integers(1 << index.bits, size=(2000, num_symbols), dtype=np.uint16)
    # Worst case: all chunks but one have more mismatches than a key tolerates.
    errors = np.full((2000, index.chunks, 1), index.chunk_errors + 1)
    errors[np.arange(2000), rng.integers(index.chunks, size=2000)] -= 1
    positions = rng.random((2000, index.chunks, index.chunk_symbols)).argsort(axis=2)
    right = left ^ (positions < errors).reshape(2000, num_symbols)
    assert ((left != right).sum(axis=1) == index.radius).all() and index.within_radius(
        left, right
    ).all()
    key_matches = index.keys(left) == index.keys(right)
    assert (
        key_matches.any(axis=1).all()
        and (key_matches.argmax(axis=1) == index.first_shared_slot(left, right)).all()
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir), find_duplicates_brute_force(docs, 2)
    )


@pytest.mark.parametrize(("width", "tile_side"), [(2, 7), (5, 1024)])
def test_finds_duplicate_pairs_not_involving_bucket_representative(
    spark, width, tile_side
):
    """Find near-duplicate pairs that share most keys with a large cluster but are too dissimilar to link through it."""
    base_text = generate_text(1, 50 * width)
    texts = [base_text] * 30 + [
        add_typos(base_text, seed, seed % 8) for seed in range(120)
    ]
    for seed in range(200, 240):
        variant = add_typos(base_text, seed, 7)
        texts += [variant, add_typos(variant, -seed, 5)]
    chained_text = generate_text(2, 300)
    for seed in range(25):
        texts.append(chained_text := add_typos(chained_text, seed, 20 // width))
    docs = [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]
    assert_same_rows(
        find_near_duplicates(table(spark, docs), Similarity(width), tile_side),
        find_duplicates_brute_force(docs, width),
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(3, 12).split()
    long_text = generate_text(4, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        add_typos(long_text, 1, 2000),
        long_text[: len(long_text) // 2] + generate_text(5, 100_000),
    ]
    texts += [
        " ".join(words[:9]),
        " ".join(words[:11]),
        " ".join(words[::-1][:9]),
        " ".join(words[::-1]),
    ]
    docs = [*enumerate(texts), (None, "one"), (3, "one")]
    docs += [(2**62, "two words"), (2**62, "ONE"), (2**62 + 1, "Two words")]
    colliding_cols_df = table(spark, docs).withColumns(
        dict.fromkeys(["kept", "digest", "component_id", "low"], lit("x"))
    )
    assert_same_rows(
        find_near_duplicates(colliding_cols_df, Similarity(2)),
        find_duplicates_brute_force(docs, 2),
    )


def test_keeps_one_full_row_per_cluster(spark):
    text = generate_text(6, 100)
    rows = [(1, text, "a"), (1, text, "a"), (2, add_typos(text, 1, 1), "b")]
    rows += [(3, None, "c"), (4, None, None), (None, text, "d")]
    docs_df = table(spark, rows, "doc_id long, text string, kept string")
    deduped_df = drop_near_duplicates(docs_df.select("kept", "doc_id", "text"))
    assert_same_rows(
        deduped_df,
        [(label, doc_id, doc_text) for doc_id, doc_text, label in (rows[0], *rows[3:])],
    )


def test_deduplicates_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    docs = [(i, add_typos(generate_text(i % 3, 100), i, i % 4)) for i in range(60)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(table(spark, docs))
        assert "Broadcast" not in get_executed_plan(deduped_df)
        assert_same_rows(
            deduped_df,
            [
                docs[doc_id]
                for doc_id, _, _, is_kept in find_duplicates_brute_force(docs, 5)
                if is_kept
            ],
        )


def test_deduplicates_with_bloom_filter_fallback(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    docs = [(i, add_typos(generate_text(i % 40, 100), i, i % 3)) for i in range(90)]
    deduped_df = drop_near_duplicates(table(spark, docs, "doc_id int, text string"))
    assert_same_rows(
        deduped_df,
        [
            docs[doc_id]
            for doc_id, _, _, is_kept in find_duplicates_brute_force(docs, 5)
            if is_kept
        ],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_connected_components_span_many_partitions(spark):
    nodes = np.random.default_rng(1).permutation(300).tolist()
    edges_df = table(
        spark, [*pairwise(nodes[:200]), (nodes[250], nodes[251])], "low long, high long"
    )
    expected = [
        (node, min(component))
        for component in (nodes[:200], nodes[250:252])
        for node in component
    ]
    assert_same_rows(find_connected_components(edges_df, links_per_task=30), expected)
