"""Connected components by alternating star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
with the logarithm of the longest path, and a node's neighbours are never collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from wardflow.operators.joins import splittable_join
from wardflow.sources.scratch import materialize, release


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Label each `node` that has an edge to another node with its smallest reachable node ID, as `component`."""
    oriented_edges = edges.select(
        greatest(source_col, target_col).alias("high"),
        least(source_col, target_col).alias("low"),
    )
    links = materialize(oriented_edges.filter("high != low"))
    while not _is_star_forest(links):
        previous_links = links
        links = materialize(small_star(large_star(links)))
        release(previous_links)
    return links.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("hub"))


def large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("high", "low")
    return splittable_join(links, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(hub, low) AS low"
    )


def small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = splittable_join(links, _get_min_neighbours(links), ["high"])
    return joined.selectExpr(
        "if(low = hub, high, low) AS high", "hub AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either the centre of a star or a leaf with a single edge to a centre."""
    endpoints = links.selectExpr(
        "inline(array(struct(high AS node, 1 AS down), struct(low AS node, 0 AS down)))"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), count("*").alias("links")
    )
    return nodes.filter("down = 1 AND links > 1").isEmpty()
