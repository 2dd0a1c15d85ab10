"""Change detection between table snapshots before and after a merge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from wardflow.operators.frames import quoted
from wardflow.operators.joins import splittable_join


def classify_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `after` with each row's `change_type` relative to `before`: inserted, updated or unchanged."""
    columns = [quoted(name) for name in after.columns]
    row_struct = f"struct({', '.join(columns)})"
    joined = after.join(
        before.selectExpr(*map(quoted, keys), f"{row_struct} AS _before"),
        list(keys),
        "left",
    )
    return joined.selectExpr(
        *columns,
        f"""CASE WHEN _before IS NULL THEN 'inserted' WHEN _before <=> {row_struct} THEN 'unchanged'
            ELSE 'updated' END AS change_type""",
    )


def classify_group_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `classify_changes`, but for non-unique keys: a key is unchanged if its multiset of rows is the same."""
    row_struct = struct(*map(quoted, after.columns)).alias("row")
    combined = before.select(*keys, row_struct, lit(-1).alias("side")).union(
        after.select(*keys, row_struct, lit(1))
    )
    count_diffs = combined.groupBy(*keys, "row").agg(
        F.sum("side").alias("balance"), F.min("side").alias("side")
    )
    change_expr = "CASE WHEN min(side) = 1 THEN 'inserted' WHEN every(balance = 0) THEN 'unchanged' ELSE 'updated' END"
    changes = count_diffs.groupBy(*keys).agg(expr(change_expr).alias("change_type"))
    return splittable_join(after, changes, keys).select(
        *map(quoted, after.columns), "change_type"
    )
