"""Reshaping operators for time series: long-to-wide pivots, last-value aggregation and one-hot encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardflow.operators.frames import quoted, sql_string_literal
from wardflow.operators.selection import filter_required_key


def pivot_last(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    value_columns: Mapping[str, str],
    order_by: str,
    skip_nulls: bool = True,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Pivot to one row per key and one column per variable, keeping the last value by the `order_by` expression.

    `value_columns` maps each variable to its source column, so numeric and string values can share a pivot.
    Rows with a null key are dropped. If `skip_nulls` is false, the last value is kept even when it is null.
    `also` lists additional aggregates. This needs one shuffle, whereas `DataFrame.pivot` needs two.
    """
    agg_exprs = []
    for name, value_column in value_columns.items():
        condition = f"{quoted(pivot_column)} = {sql_string_literal(name)}"
        if skip_nulls:
            condition += f" AND {quoted(value_column)} IS NOT NULL"
        agg_exprs.append(
            expr(
                f"max_by({quoted(value_column)}, {order_by}) FILTER (WHERE {condition}) AS {quoted(name)}"
            )
        )
    return filter_required_key(df, *keys).groupBy(*keys).agg(*agg_exprs, *also)


def last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the last non-null value of each column per key, ordered by the `order_by` expression.

    Columns are aggregated independently. `also` lists additional aggregates to compute in the same pass.
    """
    agg_exprs = [
        expr(f"max_by({name}, {order_by}) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in map(quoted, columns)
    ]
    return df.groupBy(*keys).agg(*agg_exprs, *also)


def one_hot(
    df: DataFrame, vocabularies: Mapping[str, Sequence[str | float]]
) -> DataFrame:
    """Replace each column that has a vocabulary with appended 0/1 indicator columns named `<column>-><value>`.

    Strings must match exactly, and numbers are compared numerically. Null and out-of-vocabulary values encode
    as all zeros, so the indicator columns depend only on the vocabularies and never on the data.
    """
    dtypes = dict(df.dtypes)
    passthrough_columns = [
        quoted(name) for name in dtypes if not vocabularies.get(name)
    ]
    indicators = [
        f"int(({quoted(name)} = try_cast({sql_string_literal(value)} AS {dtype})) IS TRUE) AS {quoted(f'{name}->{value}')}"
        for name, dtype in dtypes.items()
        for value in dict.fromkeys(map(str, vocabularies.get(name, ())))
    ]
    return df.selectExpr(*passthrough_columns, *indicators)
