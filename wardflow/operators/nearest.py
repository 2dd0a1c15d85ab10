"""Nearest-neighbour search for low-dimensional points in the unit cube, using joins on progressively coarser grids."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, row_number, sequence

from wardflow.operators.frames import quoted, union_all
from wardflow.sources.scratch import materialize

_MAX_INITIAL_CELL_SIZE = 256
_CELL_GROWTH_FACTOR = 1.6


def find_nearest_neighbours(
    points: DataFrame,
    key: str,
    owner_col: str,
    coordinate_cols: Sequence[str],
    k: int,
    approx_factor: float = 1.0,
) -> DataFrame:
    """Find each point's `k` nearest neighbours among points with a different owner.

    Returns the `key` column, `neighbour_no`, `neighbour` and `distance`. The n-th neighbour is at most
    `approx_factor` times as far away as the exact n-th neighbour.

    Each iteration joins the pending points to the grid cells within the search radius and resolves those that
    find `k` neighbours. The initial grid is fine enough to cap the points per cell, so dense regions are resolved
    before the cells grow. `points` should be materialized.
    """
    axes = range(len(coordinate_cols))
    pending = points.selectExpr(
        f"{quoted(key)} AS id",
        f"{quoted(owner_col)} AS owner",
        *(f"{quoted(name)} AS x{axis}" for axis, name in enumerate(coordinate_cols)),
    )
    # Among points with identical coordinates, keeping 2k with at most k per owner is enough for any query.
    position_cols = [f"x{axis}" for axis in axes]
    pruned = _first(
        _first(pending, [*position_cols, "owner"], ["id"], k),
        position_cols,
        ["id"],
        2 * k,
    ).drop("rank")
    candidates = materialize(
        pruned.toDF("neighbour", "other_owner", *(f"y{axis}" for axis in axes))
    )
    cell_cols = [f"cell{axis}" for axis in axes]

    def assign_cells(radius: float) -> DataFrame:
        return candidates.selectExpr(
            "*", *(f"floor(y{axis} / {2 * radius}D) AS cell{axis}" for axis in axes)
        )

    radius = (k / max(candidates.count(), 1)) ** (1 / len(axes)) / 3
    while (
        not assign_cells(radius)
        .groupBy(*cell_cols)
        .count()
        .filter(f"count > {max(_MAX_INITIAL_CELL_SIZE, 2 * k)}")
        .isEmpty()
    ):
        radius /= 2

    distance = expr(
        f"sqrt({' + '.join(f'pow(x{axis} - y{axis}, 2)' for axis in axes)})"
    )
    resolved_dfs = []
    while True:
        # A cell is twice as wide as the radius, so two cells along each axis cover the whole search radius.
        corners = pending.withColumn(
            "corner", explode(sequence(lit(0), lit(2 ** len(axes) - 1)))
        )
        probes = corners.selectExpr(
            "*",
            *(
                f"floor(x{axis} / {2 * radius}D - 0.5) + getbit(corner, {axis}) AS cell{axis}"
                for axis in axes
            ),
        )
        # The planner estimates the probes' size from the points' files and would broadcast them without this hint.
        cells = assign_cells(radius).hint("shuffle_hash")
        pairs = probes.join(cells, cell_cols).filter(
            expr("owner != other_owner") & (distance <= approx_factor * radius)
        )
        neighbours = pairs.select("id", "neighbour", distance.alias("distance"))
        neighbours = _first(neighbours, ["id"], ["distance", "neighbour"], k)
        neighbours = materialize(
            neighbours.withColumn(
                "enough", F.count("*").over(Window.partitionBy("id")) == k
            )
        )
        resolved_ids = (
            neighbours.filter(col("rank") == k).select("id").hint("shuffle_hash")
        )
        pending = materialize(pending.join(resolved_ids, "id", "left_anti"))
        if radius >= math.sqrt(len(axes)) or pending.isEmpty():
            ranked = union_all([*resolved_dfs, neighbours])
            return ranked.selectExpr(
                f"id AS {quoted(key)}", "rank AS neighbour_no", "neighbour", "distance"
            )
        resolved_dfs.append(neighbours.filter("enough"))
        radius *= _CELL_GROWTH_FACTOR


def _first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first `count` rows per key, with their `rank`.

    Spark also applies the limit before the shuffle, so a large group is never sent to one task in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= count)
