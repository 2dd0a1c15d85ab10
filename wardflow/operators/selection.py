"""Projections and row filters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from wardflow.operators.frames import quoted


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, in mapping order."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items())
    )


def project_features(
    df: DataFrame, leading_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select `leading_columns`, then `features`, expanding one-hot encoded features to their indicator columns."""
    columns = df.columns
    selected_columns = list(leading_columns)
    for feature in features:
        selected_columns += [
            name for name in columns if name.startswith(f"{feature}->")
        ] or [feature]
    if missing_columns := [name for name in selected_columns if name not in columns]:
        raise ValueError(
            f"There is no column {', '.join(missing_columns)}; choose from {', '.join(columns)}"
        )
    return df.selectExpr(*map(quoted, selected_columns))


def filter_unflagged(df: DataFrame, flag_column: str) -> DataFrame:
    """Keep rows where `flag_column` is null. Any other value counts as flagged, even '0'."""
    return df.filter(isnull(flag_column))


def filter_category(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Keep rows where `column` is in `allowed_values`. Matching is case- and whitespace-sensitive."""
    return df.filter(col(column).isin(*allowed_values))


def filter_required_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of `keys` is null, using a predicate that can be pushed down to the file scan."""
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def filter_valid_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of `columns` are null."""
    return df.filter(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
