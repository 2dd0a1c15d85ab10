"""Approximate cosine nearest neighbour search over balanced posting lists (Chen et al., "SPANN", NeurIPS 2021).

Only the centroids and their graph are held in memory. Every vector is assigned to its nearest posting list, and
replicated to a few more if it lies on a boundary. A query probes the lists whose distance is within a pruning
ratio of the nearest list's. The right ratio depends on the data, so it is calibrated by measuring recall against
brute force.

Neighbouring lists form a shard. A vector or query is shuffled once to each relevant shard, with a bitmap of its
lists in that shard, and each shard returns the top results across those lists.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import broadcast, ceil, col, count, dense_rank, desc, size
from pyspark.sql.types import ArrayType, LongType, MapType, StructType

from wardflow.llm.centroid_graph import CentroidGraph
from wardflow.llm.frames import bounded_sample
from wardflow.session import log
from wardflow.sources.scratch import materialize

_NEIGHBOUR_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_PRUNING_RATIOS = (*(1 + 0.01 * 1.05**step for step in range(140)), math.inf)
_LISTS_PER_SHARD = 32
_PRODUCTS_PER_BATCH = 1 << 20
_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. The sample size and probe query count bound the data collected to the driver."""

    # Target number of vectors per posting list, excluding replicas. Lists grow beyond this at `max_lists`.
    list_size: int = 128
    max_lists: int = 8192
    # Centroids are fitted on this many vectors per list, and on at most `max_sample` in total.
    sample_per_list: int = 32
    max_sample: int = 65_536
    # A vector is assigned to at most `replicas` lists, within `boundary_ratio` times the nearest list's distance.
    replicas: int = 4
    boundary_ratio: float = 1.25
    # Calibration picks the smallest pruning ratio that reaches this recall on `probe_queries` indexed vectors.
    target_recall: float = 0.97
    probe_queries: int = 256
    # Approximate per-task limit on a shard's vectors, and separately on its queries.
    tile_side: int = 16_384


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `postings` (`vec_id`, `embedding`, `lists`), with the pruning `ratio` and its measured `recall`."""

    postings: DataFrame
    graph: Broadcast
    dimensions: int
    k: int
    ratio: float
    recall: float
    settings: IndexSettings

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the approximate `k` nearest neighbours for each row of `vec_id` and `embedding`.

        Returns `query_id`, `rank`, `vec_id` and `score`. The score is the cosine similarity of the original
        vectors in double precision, and ties go to the smaller id. A query never matches its own id. Queries that
        would be invalid for indexing return no rows.
        """
        select_lists = partial(
            CentroidGraph.probes, ratio=self.ratio, at_least=self.k + 1
        )
        probes = _assign_posting_lists(
            _filter_valid_vectors(queries).filter(size("embedding") == self.dimensions),
            self.graph,
            select_lists,
        )
        shard_queries, shard_postings = (
            df.selectExpr("*", "explode(shards) AS (shard, bitmap)")
            for df in (probes, self.postings)
        )
        num_splits = ceil(count("*") / self.settings.tile_side)
        grid_rows = shard_queries.groupBy("shard").agg(num_splits.alias("rows"))
        grid = broadcast(
            materialize(
                grid_rows.join(
                    shard_postings.groupBy("shard").agg(num_splits.alias("columns")),
                    "shard",
                )
            )
        )

        def group_by_tile(
            df: DataFrame, hash_axis: str, replica_axis: str
        ) -> GroupedData:
            replicated = df.join(grid, "shard").selectExpr(
                "shard",
                f"pmod(xxhash64(vec_id), {hash_axis}s) AS {hash_axis}",
                f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
                "vec_id",
                "embedding",
                "bitmap",
            )
            return replicated.groupBy("shard", "row", "column")

        k = self.k
        tiles = group_by_tile(shard_queries, "row", "column").cogroup(
            group_by_tile(shard_postings, "column", "row")
        )
        return _merge_top_k(
            tiles.applyInArrow(
                lambda tile_queries, tile_postings: _scan_lists(
                    tile_queries, tile_postings, k
                ),
                _NEIGHBOUR_SCHEMA,
            ),
            k,
        )


def build_index(
    vectors: DataFrame, k: int, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build a `k`-nearest-neighbour index over every valid row of `vec_id` and `embedding`.

    A row is invalid if its id or vector is null, if the vector is zero or has a null or non-finite component,
    or if its dimension is not the most common one. Duplicate rows appear once in search results. Other columns
    are ignored, and empty input produces an index that returns no matches.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(size("embedding") == dimensions)

    num_lists = min(math.ceil(num_vectors / settings.list_size), settings.max_lists)
    sample_size = (
        min(num_lists * settings.sample_per_list, settings.max_sample)
        + settings.probe_queries
    )
    sample = bounded_sample(valid_vectors, sample_size, "vec_id", "embedding").toArrow()
    # Hold out the probe queries from the fit, because training vectors lie unusually close to their centroids.
    probe_queries = sample[: min(settings.probe_queries, len(sample) * 2 // 3)]
    training_vectors = (
        _to_unit_vectors(sample[len(probe_queries) :])
        if len(sample)
        else np.ones((1, dimensions))
    )
    graph = CentroidGraph.fit(
        training_vectors, min(max(num_lists, 1), len(training_vectors))
    )
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(
        (graph.centroids, graph.edges)
    )

    select_lists = partial(
        CentroidGraph.homes, ratio=settings.boundary_ratio, replicas=settings.replicas
    )
    postings = _assign_posting_lists(valid_vectors, broadcast_graph, select_lists)
    ratio, recall = _calibrate_pruning_ratio(
        postings, graph, probe_queries, k, settings.target_recall
    )
    log.info(
        "Indexed %d vectors in %d lists; the ratio %.3f gives a recall of %.3f",
        num_vectors,
        num_lists,
        ratio,
        recall,
    )
    return VectorIndex(
        postings, broadcast_graph, dimensions, k, ratio, recall, settings
    )


def find_exact_neighbours(queries: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """Run a batched brute-force search for a small set of queries. Queries and vectors must already be valid."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(queries, pa.table(batch), k).to_batches()

    return _merge_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            scan_batches, _NEIGHBOUR_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _assign_posting_lists(
    vectors: DataFrame, broadcast_graph: Broadcast, select_lists: Callable
) -> DataFrame:
    """Materialize the vectors with the posting `lists` chosen by `select_lists` and a bitmap of them per shard."""

    def build_shard_bitmaps(list_ids: np.ndarray) -> list[tuple[int, int]]:
        bitmaps = Counter()
        for list_id in list_ids.tolist():
            bitmaps[list_id // _LISTS_PER_SHARD] |= 1 << list_id % _LISTS_PER_SHARD
        return list(bitmaps.items())

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(*broadcast_graph.value)
        for batch in batches:
            for block in pa.table(batch).to_batches(graph.block_rows()):
                list_ids = select_lists(graph, _to_unit_vectors(pa.table(block)))
                shards = pa.array(
                    map(build_shard_bitmaps, list_ids), pa.map_(pa.int64(), pa.int64())
                )
                yield block.append_column("lists", pa.array(list_ids)).append_column(
                    "shards", shards
                )

    schema = StructType(list(vectors.schema)).add("lists", ArrayType(LongType()))
    return materialize(
        vectors.mapInArrow(
            assign_lists, schema.add("shards", MapType(LongType(), LongType()))
        )
    )


def _calibrate_pruning_ratio(
    postings: DataFrame,
    graph: CentroidGraph,
    queries: pa.Table,
    k: int,
    target_recall: float,
) -> tuple[float, float]:
    """Return the smallest pruning ratio that reaches the target recall, and its measured recall.

    Lists are scanned exhaustively, so a true neighbour is found if and only if one of its lists is probed.
    """
    if not len(queries):
        return _PRUNING_RATIOS[0], 1.0
    unit_queries = _to_unit_vectors(queries)
    row_by_id = {
        query_id: row for row, query_id in enumerate(queries["vec_id"].to_pylist())
    }
    exact_neighbours = find_exact_neighbours(
        queries.take(list(row_by_id.values())), postings, k
    )
    ground_truth = (
        postings.join(broadcast(exact_neighbours), "vec_id")
        .select("query_id", "vec_id", "lists")
        .distinct()
        .collect()
    )
    blocks = np.split(
        unit_queries, range(graph.block_rows(), len(unit_queries), graph.block_rows())
    )

    def measure_recall(ratio: float) -> float:
        probed = [
            set(list_ids.tolist())
            for block in blocks
            for list_ids in graph.probes(block, ratio, k + 1)
        ]
        return 1 - sum(
            probed[row_by_id[query_id]].isdisjoint(list_ids)
            for query_id, _, list_ids in ground_truth
        ) / max(len(ground_truth), 1)

    min_ratio = _PRUNING_RATIOS[
        bisect_left(
            _PRUNING_RATIOS,
            target_recall,
            hi=len(_PRUNING_RATIOS) - 1,
            key=measure_recall,
        )
    ]
    return min_ratio, measure_recall(min_ratio)


def _merge_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    """Merge partial results into the top `k` per query. Spark applies the limit in each task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        neighbours.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _scale_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, each scaled by a power of two, which is exact and prevents overflow."""
    matrix = (
        vectors["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _to_unit_vectors(vectors: pa.Table) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors)
    return (matrix / norms[:, None]).astype(np.float32)


def _scan_lists(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbours among the posting lists it probes in one tile."""
    query_bitmaps = queries["bitmap"].to_numpy()
    candidate_bitmaps = candidates["bitmap"].to_numpy()
    list_masks = [
        (query_bitmaps >> bit & 1 == 1, candidate_bitmaps >> bit & 1 == 1)
        for bit in range(_LISTS_PER_SHARD)
    ]
    neighbours = pa.concat_tables(
        _find_k_nearest(
            queries.filter(query_mask), candidates.filter(candidate_mask), k
        )
        for query_mask, candidate_mask in list_masks
    )
    return _take_top_k(
        neighbours.group_by(neighbours.column_names, use_threads=False).aggregate([]), k
    )


def _take_top_k(neighbours: pa.Table, k: int) -> pa.Table:
    ordered = neighbours.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(ordered)) - np.searchsorted(query_ids, query_ids) < k
    )


def _find_k_nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's exact `k` nearest neighbours among the candidates.

    A matrix product can round identical vectors differently, so it is only used to build a shortlist. The
    shortlist is rescored pair by pair, which gives a pair the same score in every tile.
    """
    if not len(queries) or not len(candidates):
        return _NEIGHBOUR_ARROW_SCHEMA.empty_table()
    (query_matrix, query_norms), (candidate_matrix, candidate_norms) = _scale_vectors(
        queries
    ), _scale_vectors(candidates)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    # Drop duplicate rows. Among identical vectors, only the smallest ids can reach the top k.
    group_ids = np.unique(
        candidate_matrix.view(f"V{candidate_matrix[0].nbytes}").ravel(),
        return_inverse=True,
    )[1]
    order = np.lexsort((vec_ids, group_ids))
    order = order[
        np.r_[True, (np.diff(group_ids[order]) != 0) | (np.diff(vec_ids[order]) != 0)]
    ]
    order = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order]) <= k
    ]
    candidate_matrix, candidate_norms, vec_ids = (
        candidate_matrix[order],
        candidate_norms[order],
        vec_ids[order],
    )

    unit_candidates = (candidate_matrix / candidate_norms[:, None]).T
    cutoff_index = max(len(vec_ids) - k, 0)
    results = []
    for block in np.array_split(
        np.arange(len(query_matrix)),
        len(query_matrix) * len(candidate_matrix) // _PRODUCTS_PER_BATCH + 1,
    ):
        approx_scores = (
            query_matrix[block] / query_norms[block, None]
        ) @ unit_candidates
        approx_scores[query_ids[block, None] == vec_ids] = -np.inf
        rows, columns = np.nonzero(
            approx_scores
            > np.partition(approx_scores, cutoff_index, axis=1)[:, [cutoff_index]]
            - 1e-12
        )
        rows, chunks = block[rows], [
            slice(start, start + _PAIRS_PER_BATCH)
            for start in range(0, len(rows) + 1, _PAIRS_PER_BATCH)
        ]
        dot_products = np.concatenate(
            [
                (query_matrix[rows[chunk]] * candidate_matrix[columns[chunk]]).sum(
                    axis=1
                )
                for chunk in chunks
            ]
        )
        scores = dot_products / (query_norms[rows] * candidate_norms[columns])
        results.append(
            _take_top_k(
                pa.table(
                    [query_ids[rows], vec_ids[columns], scores],
                    schema=_NEIGHBOUR_ARROW_SCHEMA,
                ),
                k,
            )
        )
    return pa.concat_tables(results)
