"""Order-dependent operators that avoid processing all of a key's rows in one task.

A window partitioned by patient sorts all of that patient's rows in a single task. These operators split
each key into blocks of consecutive rows, usually calendar days, and process the blocks in parallel.
Only the block boundary rows are shuffled to one task per key, to propagate values between blocks.
The input is scanned once, with no self-join. It is repartitioned explicitly, because Spark would
otherwise skip the shuffle for an input that is already partitioned by the key alone.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from wardflow.functions.times import to_epoch_day

# Rows with a null timestamp are unordered, so they are simply hashed across this many blocks.
_NULL_TIME_BLOCKS = 4096

# Maps each running operation to its aggregate function and its binary equivalent. All ignore nulls.
_OPERATIONS = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
}


def calendar_block(time_col: str, row_id_col: str) -> Column:
    """Return a non-null block key per calendar day. Rows with a null timestamp are salted into separate blocks."""
    salt = when(isnull(time_col), pmod(F.hash(row_id_col), _NULL_TIME_BLOCKS))
    return struct(to_epoch_day(col(time_col)).alias("day"), salt.alias("spread"))


def add_next_start(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    row_id_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `next`, a struct of `start_col`, `row_id_col` and `extra_cols` from the key's next row.

    Rows are ordered by `start_col`, then `row_id_col`. A row with a null start gets a null `next` and is
    never used as another row's `next`.
    """
    current_row = when(isnotnull(start_col), struct(start_col, row_id_col, *extra_cols))
    rows = df.withColumns(
        {"_block": calendar_block(start_col, row_id_col), "_self": current_row}
    ).repartition(*keys, "_block")
    block_window = Window.partitionBy(*keys, "_block").orderBy(start_col, row_id_col)
    rows = rows.withColumns(
        {
            "next": lead("_self").over(block_window),
            "_inner": lag(lit(True)).over(block_window)
            & lead(lit(True)).over(block_window),
        }
    )
    boundary_window = Window.partitionBy(*keys, expr("if(_inner, _block, NULL)"))
    next_across_blocks = lead("_self").over(
        boundary_window.orderBy(asc_nulls_last(start_col), row_id_col)
    )
    return rows.withColumn("next", coalesce("next", next_across_blocks)).drop(
        "_block", "_self", "_inner"
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    operation: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running `min`, `max` or `sum` of each of `values` per key, up to and including the current row.

    A second column, `<name>_overall`, holds the aggregate over all of the key's rows. `order_by` must have no
    ties within a key. `block` must be non-null, and rows in the same block must be consecutive.
    """
    aggregate, combine = _OPERATIONS[operation]
    block_window = Window.partitionBy(*keys, "_block")
    running_window = block_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = df.withColumn("_block", block).repartition(*keys, "_block")
    rows = rows.withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
        | {"_last": isnull(lead(lit(True)).over(block_window.orderBy(*order_by)))}
    )

    is_block_end = col("_last")
    boundary_window = Window.partitionBy(
        *keys, expr("if(_last, NULL, _block)")
    ).orderBy(*order_by)
    preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    overall_window = boundary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = rows.withColumns(
        {
            f"_before_{name}": when(
                is_block_end, aggregate(name).over(preceding_window)
            )
            for name in values
        }
        | {
            f"{name}_overall": when(is_block_end, aggregate(name).over(overall_window))
            for name in values
        }
    )

    rows = rows.withColumns(
        {
            name: combine(F.max(f"_before_{name}").over(block_window), col(name))
            for name in values
        }
        | {
            f"{name}_overall": F.max(f"{name}_overall").over(block_window)
            for name in values
        }
    )
    return rows.drop("_block", "_last", *(f"_before_{name}" for name in values))


def asof_join(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    asof_col: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each row to the latest non-null value of each of `columns` in `series` at or before `asof_col`.

    `series` must have one row per key and `time_col`. Each value's timestamp is added as `<column>_time`.
    Only the distinct timestamps per key in `df` are unioned with the series, however many rows share one.
    """
    lookup_times = (
        df.select(*keys, asof_col).dropna().distinct().withColumn("_asked", lit(True))
    )
    observations = series.withColumnRenamed(time_col, asof_col).withColumn(
        "_asked", lit(False)
    )
    timeline = observations.select(*keys, asof_col, "_asked", *columns).unionByName(
        lookup_times, allowMissingColumns=True
    )
    timestamped = {
        f"_{name}": when(isnotnull(name), struct(asof_col, name)) for name in columns
    }
    latest = add_running_aggregates(
        timeline,
        keys,
        [asof_col, "_asked"],
        to_epoch_day(col(asof_col)),
        "max",
        timestamped,
    )
    output_cols = []
    for name in columns:
        output_cols += [
            latest[f"_{name}"][name].alias(name),
            latest[f"_{name}"][asof_col].alias(f"{name}_time"),
        ]
    return df.join(
        latest.filter("_asked").select(*keys, asof_col, *output_cols),
        [*keys, asof_col],
        "left",
    )


def sort_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows for writing, in ascending order with nulls last.

    The input partition ID is used as a tiebreaker, so that range partitioning can spread
    a heavily skewed key across many tasks.
    """
    return df.orderBy(*map(asc_nulls_last, keys), spark_partition_id())
