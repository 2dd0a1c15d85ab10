"""Deduplication operators that select the first or last rows per key.

Rows are always reduced within their input partition first, so even for a key with a billion duplicates,
only each partition's top rows are shuffled to a single task. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from wardflow.operators.frames import quoted


def sort_key(*columns: str) -> str:
    """Build a SQL expression that sorts by `columns` in ascending order with nulls last."""
    return (
        "struct("
        + ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
        + ")"
    )


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], build_agg: Callable[[str], str]
) -> DataFrame:
    columns = df.columns
    agg_exprs = [
        expr(f"{build_agg(quoted(name))} AS {quoted(name)}")
        for name in columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*map(quoted, columns))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest `order_by` per key. The expression must be non-null and tie only on duplicates."""
    return _pick_row_per_key(df, keys, lambda column: f"min_by({column}, {order_by})")


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest `order_by` per key. The expression must be non-null and tie only on duplicates."""
    return _pick_row_per_key(df, keys, lambda column: f"max_by({column}, {order_by})")


def keep_top_ranked_rows(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep all rows that tie for the lowest `order_by` per key, such as all notes from the first day.

    Spark also applies the rank limit before the shuffle, so each task emits only its own top-ranked rows.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(asc_nulls_last(order_by)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def mask_except_first_row(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order_by: Sequence[str],
    fill_value: str = "",
) -> DataFrame:
    """Replace `column` with `fill_value` on all but the first row per key, without dropping any rows.

    Rows are sorted by `order_by`, nulls last, and only duplicates may tie. A key's rows are first ranked
    within their input partition, and only the first row from each partition is shuffled to a single task.
    """
    ordering = [asc_nulls_last(name) for name in order_by]

    def mask_within_subgroups(rows: DataFrame, subgroup: Column) -> DataFrame:
        is_first = (
            row_number().over(Window.partitionBy(*keys, subgroup).orderBy(*ordering))
            == 1
        )
        ranked = rows.withColumn("_first", col("_first") & is_first)
        return ranked.withColumn(
            column, when(col("_first"), col(column)).otherwise(fill_value)
        )

    tagged_rows = df.withColumns({"_origin": spark_partition_id(), "_first": lit(True)})
    partially_masked = mask_within_subgroups(
        tagged_rows.repartition(*keys, "_origin"), col("_origin")
    )
    return mask_within_subgroups(
        partially_masked, expr("if(_first, -1, _origin)")
    ).drop("_origin", "_first")
