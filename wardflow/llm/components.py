"""Connected components for large graphs made up mostly of very small components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.operators.graph import connected_components
from wardflow.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `doc_id` in `edges` with the minimum id of its component as `component_id`.

    `edges` is a materialized edge list with `low` and `high` columns. Each task first contracts its own edges
    into star graphs, which avoids most of the global iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()]))
            if sum(chunk.shape[1] for chunk in buffer) >= links_per_task:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    star_edges = edges.coalesce(n_partitions).mapInArrow(
        contract_partition, "low long, high long"
    )
    return materialize(
        connected_components(star_edges, "low", "high").toDF("doc_id", "component_id")
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node directly to the minimum node reachable through `edges`."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"low": nodes[roots], "high": nodes})
