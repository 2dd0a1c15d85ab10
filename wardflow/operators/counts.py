"""Single-pass summary counts for tables and filter funnels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, expr, inline, lit, when

from wardflow.keys import ADMISSION_KEY
from wardflow.operators.frames import create_literal_df, sql_string_literal, union_all


def cohort_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct patients and distinct admissions in each table. Empty tables report zeros."""
    tagged_rows = union_all(
        df.selectExpr(
            f"{sql_string_literal(name)} AS table_name",
            *ADMISSION_KEY,
            "true AS present",
        )
        for name, df in tables.items()
    )
    table_names = create_literal_df(
        tagged_rows.sparkSession, [[name] for name in tables], "table_name string"
    )
    return (
        union_all([tagged_rows, table_names])
        .groupBy("table_name")
        .agg(
            count("present").alias("row_count"),
            count_distinct("patient_id").alias("patient_count"),
            count_distinct("admission_id").alias("admission_count"),
        )
    )


def filter_funnel(
    df: DataFrame,
    steps: Mapping[str, Column],
    weights: Mapping[str, Column] | None = None,
    patient: str | None = None,
) -> DataFrame:
    """For each step, count the rows that pass its condition and all earlier ones, and the rows it removes.

    `weights` gives row weights for steps where one row represents several, such as before deduplication.
    If `patient` is set, the distinct values of that column are also counted, as `patient_count`.
    """
    cumulative_condition = lit(True)
    remaining_exprs = {}
    for index, (name, condition) in enumerate(steps.items()):
        cumulative_condition &= condition
        remaining_exprs[f"left_{index}"] = when(
            cumulative_condition, (weights or {}).get(name, 1)
        )
    step_counts = df.withColumns(remaining_exprs)
    if patient:
        step_counts = step_counts.groupBy(patient).agg(
            *(F.sum(name).alias(name) for name in remaining_exprs)
        )
    totals = step_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS rows_{name}" for name in remaining_exprs),
        *(f"count({name}) AS patients_{name}" for name in remaining_exprs),
    )
    step_structs = [
        f"""struct({index + 1} AS step_no, {sql_string_literal(name)} AS step, rows_left_{index} AS rows_left,
            rows_left_{max(index - 1, 0)} - rows_left_{index} AS rows_removed,
            patients_left_{index} AS patient_count)"""
        for index, name in enumerate(steps)
    ]
    funnel = totals.select(inline(array(*map(expr, step_structs))))
    return funnel if patient else funnel.drop("patient_count")
