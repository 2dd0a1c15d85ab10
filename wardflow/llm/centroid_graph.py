"""The in-memory part of the vector index: balanced centroids and a graph for nearest-neighbour search over them.

All vectors are L2-normalised. Distances are cosine distances (one minus cosine similarity).
"""

import math
from dataclasses import dataclass

import numpy as np

from wardflow.llm.words import concat_ranges

# Distances below this are float32 rounding noise, so their ratios are meaningless.
_TOLERANCE = 1e-5
# Maximum number of (vector, centroid) pairs processed per block.
_MAX_BLOCK_CELLS = 1 << 18


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids. Each also links to the next by index, which keeps the graph connected."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, degree: int = 16
    ) -> "CentroidGraph":
        """Partition the sample into `num_lists` equal-sized clusters and build the graph over their centroids."""
        centroids = np.array(_fit_balanced_centroids(sample, num_lists), np.float32)
        neighbours = [
            np.argsort(-block @ centroids.T, axis=1)[:, 1 : degree + 1]
            for block in _split_into_blocks(centroids, num_lists)
        ]
        return cls(
            centroids,
            np.column_stack(
                [np.vstack(neighbours), (np.arange(num_lists) + 1) % num_lists]
            ),
        )

    def block_rows(self) -> int:
        """Return the number of vectors to search per block."""
        return max(1, _MAX_BLOCK_CELLS // len(self.centroids))

    def search(
        self, vectors: np.ndarray, ratio: float, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Run a beam search for each vector's nearest centroids, starting from a few fixed entry points.

        The search is greedy until it reaches a local minimum. After that, a centroid is expanded if it is among the
        `beam` nearest visited, or within `ratio` times the best distance. Returns the row index, centroid index,
        distance and zero-based rank of every visited (vector, centroid) pair, sorted by row and rank.
        """
        num_vectors, num_lists, vectors = (
            len(vectors),
            len(self.centroids),
            vectors.astype(np.float32),
        )
        visited = np.zeros(num_vectors * num_lists, bool)
        best_distances = np.full((num_vectors, beam), np.inf, np.float32)
        results = []

        def visit(pair_ids: np.ndarray) -> tuple[np.ndarray, ...]:
            pair_ids = np.sort(pair_ids[~visited[pair_ids]])
            pair_ids = pair_ids[np.diff(pair_ids, prepend=-1) > 0]
            visited[pair_ids] = True
            rows, nodes = np.divmod(pair_ids, num_lists)
            distances = np.maximum(
                1 - np.einsum("ij,ij->i", vectors[rows], self.centroids[nodes]),
                _TOLERANCE,
            )
            positions = _rank_within_rows(rows)
            new_distances = np.full(
                (num_vectors, positions.max(initial=0) + 1), np.inf, np.float32
            )
            new_distances[rows, positions] = distances
            best_distances[:] = np.sort(
                np.hstack([best_distances, new_distances]), axis=1
            )[:, :beam]
            results.append((rows, nodes, distances))
            return results[-1]

        visit(
            (
                np.arange(num_vectors)[:, None] * num_lists
                + np.arange(0, num_lists, math.isqrt(num_lists))
            ).ravel()
        )
        for width, max_ratio in ((2, 1.0), (beam, ratio)):
            rows, nodes, distances = map(np.concatenate, zip(*results, strict=True))
            while len(rows):
                to_expand = (
                    distances
                    <= np.maximum(
                        best_distances[:, width - 1], max_ratio * best_distances[:, 0]
                    )[rows]
                )
                rows, nodes, distances = visit(
                    (
                        rows[to_expand, None] * num_lists + self.edges[nodes[to_expand]]
                    ).ravel()
                )
        rows, nodes, distances = map(np.concatenate, zip(*results, strict=True))
        order = np.lexsort((nodes, distances, rows))
        return (
            rows[order],
            nodes[order],
            distances[order],
            _rank_within_rows(rows[order]),
        )

    def probes(
        self, queries: np.ndarray, ratio: float, at_least: int
    ) -> list[np.ndarray]:
        """Return the posting lists to probe for each query.

        These are the `at_least` nearest lists, plus any others within `ratio` times the best distance.
        """
        rows, nodes, distances, ranks = self.search(queries, ratio, max(at_least, 8))
        selected = (ranks < at_least) | (
            distances <= ratio * distances[ranks == 0][rows]
        )
        return np.split(nodes[selected], np.flatnonzero(ranks[selected] == 0)[1:])

    def homes(
        self, vectors: np.ndarray, ratio: float, replicas: int
    ) -> list[np.ndarray]:
        """Assign each vector to its nearest posting list, and boundary vectors to up to `replicas` lists in total.

        An additional list's centroid must be within `ratio` times the best distance, and closer to the vector than
        to any centroid already assigned; otherwise the same queries would probe both lists.
        """
        beam = 2 * replicas + 4
        rows, nodes, distances, ranks = self.search(vectors, 1.0, beam)
        within_ratio = distances <= ratio * distances[ranks == 0][rows]
        assignments = np.repeat(nodes[ranks == 0][:, None], replicas, axis=1)
        counts = np.ones(len(vectors), int)
        for rank in range(1, beam):
            idx = np.flatnonzero(
                (ranks == rank) & within_ratio & (counts[rows] < replicas)
            )
            centroid_distances = 1 - np.einsum(
                "ikj,ij->ik",
                self.centroids[assignments[rows[idx]]],
                self.centroids[nodes[idx]],
            )
            idx = idx[centroid_distances.min(axis=1) >= distances[idx]]
            assignments[rows[idx], counts[rows[idx]]] = nodes[idx]
            counts[rows[idx]] += 1
        return [
            list_ids[:count]
            for list_ids, count in zip(assignments, counts, strict=True)
        ]


def _rank_within_rows(rows: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among those with the same row index. `rows` must be sorted."""
    counts = np.bincount(rows)
    return concat_ranges(np.zeros_like(counts), counts)


def _split_into_blocks(vectors: np.ndarray, num_lists: int) -> list[np.ndarray]:
    return np.array_split(
        vectors, min(len(vectors), len(vectors) * num_lists // _MAX_BLOCK_CELLS + 1)
    )


def _fit_balanced_centroids(
    points: np.ndarray, num_lists: int, num_iterations: int = 8
) -> list[np.ndarray]:
    """Fit centroids by bisecting k-means, splitting the points in proportion to each side's number of clusters."""
    centroid = points.mean(axis=0)
    if num_lists == 1:
        return [centroid / (np.linalg.norm(centroid) or 1)]
    split_index = len(points) * (num_lists // 2) // num_lists
    direction = points[0] - centroid
    for _ in range(num_iterations):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_balanced_centroids(left, num_lists // 2) + _fit_balanced_centroids(
        right, num_lists - num_lists // 2
    )
