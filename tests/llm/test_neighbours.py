import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_rows
from wardflow.llm.centroid_graph import CentroidGraph
from wardflow.llm.jobs import nearest_embeddings, read_table
from wardflow.llm.neighbours import IndexSettings, build_index

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def find_neighbours_brute_force(rows, is_query, k=5):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    for i in np.flatnonzero(is_query(ids)):
        scores = (matrix * matrix[i]).sum(axis=1) / (norms * norms[i])
        nearest = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        for rank, j in enumerate(nearest, 1):
            yield int(ids[i]), rank, int(ids[j]), float(scores[j])


def recall(actual, expected):
    scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in actual
    }
    assert len(scores) == len(actual) == len(expected)
    return np.mean(
        [
            scores.get((query_id, neighbour_id)) == pytest.approx(score, abs=1e-14)
            for query_id, _, neighbour_id, score in expected
        ]
    )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)] + 0.4 * rng.normal(
        size=(count, 16)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    expected = list(
        find_neighbours_brute_force(
            collect_rows(read_table(spark, large_sample_dir, "embeddings")),
            lambda ids: ids % 50 == 0,
        )
    )
    assert (
        recall(collect_rows(nearest_embeddings(spark, large_sample_dir)), expected)
        >= 0.9
    )


def test_graph_finds_nearest_centroid_without_exhaustive_search():
    points = generate_clustered_vectors(8000)
    graph = CentroidGraph.fit(points, 500)
    rows, nodes, _, ranks = graph.search(points[:400], 1.0, beam=12)
    assert (
        np.mean(nodes[ranks == 0] == (points[:400] @ graph.centroids.T).argmax(axis=1))
        > 0.95
    )
    assert len(rows) < 0.4 * 400 * 500


def test_posting_lists_are_balanced_and_hot_vector_is_tiled(spark):
    points = generate_clustered_vectors(6000)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, 5, IndexSettings(list_size=64, tile_side=300))
    postings = collect_rows(index.postings.select("vec_id", "lists"))
    assert sorted(vec_id for vec_id, _ in postings) == list(range(6000))
    assert {1, 2} <= {len(set(list_ids)) for _, list_ids in postings} <= {1, 2, 3, 4}
    assert (
        max(
            Counter(list_ids[0] for vec_id, list_ids in postings if vec_id % 3).values()
        )
        < 4 * 64
    )

    actual = collect_rows(index.search(vectors_df.filter("vec_id % 20 = 0")))
    assert (
        recall(
            actual, list(find_neighbours_brute_force(rows, lambda ids: ids % 20 == 0))
        )
        >= 0.9
        and index.recall >= 0.97
    )
    assert [
        neighbour_id for query_id, _, neighbour_id, _ in sorted(actual) if query_id == 0
    ] == [3, 6, 9, 12, 15]


def test_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (7, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (-5, [4.0, 0.0]),
        (2**60, [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(["lists", "score", "rank"], lit("x"))
    )
    assert_same_rows(
        build_index(vectors_df, 5).search(vectors_df),
        find_neighbours_brute_force(valid_rows, lambda ids: ids == ids),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1e300, 1e300])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert build_index(vectors_df, 5).search(vectors_df).count() == 0
