"""Labelled daily and hourly time series per admission.

Values are never averaged: each period takes the last non-null value of each column, ordered by stay and
then time. Chart data is aggregated in stages (by stay and period, by admission and period, then collapsing
older history), so the join and windows process one row per stay and period regardless of charting frequency.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    row_number,
    when,
)

from wardflow.features import (
    GCS_COMPONENTS,
    GCS_TOTAL,
    COMPUTED_VOCABULARIES,
    FEATURES,
    NORMAL_VALUES,
    PANEL_LABELS,
    Settings,
    charted,
)
from wardflow.functions.coma import choices_literal, gcs_total, label_to_score
from wardflow.functions.times import to_day, to_hour
from wardflow.keys import ADMISSION_KEY, ADMISSION_DAY_KEY, STAY_KEY, STAY_DAY_KEY
from wardflow.operators.frames import quoted
from wardflow.operators.history import collapse_history
from wardflow.operators.reshape import last_non_null, one_hot
from wardflow.operators.selection import project_features
from wardflow.sources.dictionary import ItemDictionary


def join_stay_events(
    stays: DataFrame, events: DataFrame, labels: Sequence[str] = PANEL_LABELS
) -> DataFrame:
    """Join each stay's ICU entry time and labels to its events, regardless of event time."""
    return events.join(
        project_features(stays, STAY_KEY, list(dict.fromkeys(["icu_in", *labels]))),
        STAY_KEY,
    )


def aggregate_stay_days(
    wide_chart: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Aggregate the wide chart to each feature's last non-null value per stay and calendar date."""
    with_date = wide_chart.withColumn("record_date", to_day(wide_chart["record_time"]))
    return last_non_null(with_date, STAY_DAY_KEY, charted(features), "record_time")


def build_daily_series(
    stays: DataFrame,
    stay_days: DataFrame,
    features: Sequence[str] = FEATURES,
    window: int = Settings.window,
    labels: Sequence[str] = PANEL_LABELS,
) -> DataFrame:
    """Build each admission's daily series from the numeric output of `aggregate_stay_days`.

    The latest `window` charted days get one row each. Earlier days are collapsed into a single row
    with the latest date it covers, so an admission has at most `window + 1` rows.
    """
    columns = [*labels, *charted(features)]
    history = collapse_history(
        _merge_across_stays(stays, stay_days, "record_date", labels, features),
        ADMISSION_KEY,
        window,
    )
    collapsed = last_non_null(history, ADMISSION_DAY_KEY, columns, "observed_date")
    return project_features(
        _with_gcs_total(collapsed, features), [*ADMISSION_DAY_KEY, *labels], features
    )


def build_one_hot_series(
    stays: DataFrame,
    wide_chart: DataFrame,
    dictionary: ItemDictionary,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the daily series from a wide chart with text labels, one-hot encoding the categorical features.

    Each GCS label is encoded as a score and a vocabulary index, because aggregating strings would force a
    sort-based aggregation at every step. Only non-categorical components need to keep their text.
    """
    features = settings.features
    labels = settings.stay_columns
    scores = {
        component: dictionary.scores(component)
        for component in GCS_COMPONENTS
        if component in features
    }
    if missing := [
        component
        for component, choices in scores.items()
        if not choices and component in dictionary.variables()
    ]:
        raise ValueError(
            f"One-hot encoding needs the dictionary's choices for {', '.join(missing)}"
        )
    vocabularies = (
        COMPUTED_VOCABULARIES | scores
        if settings.categorical is None
        else settings.categorical
    )
    encoded, decoded = {}, {}
    for component, choices in scores.items():
        text = wide_chart[component]
        label_col = f"{component}_label"
        score = coalesce(label_to_score(text, choices_literal(choices)), lit(0.0))
        encoded[component], encoded[label_col], decoded[component] = (
            when(isnotnull(text), score),
            text,
            col(label_col),
        )
        if vocabularies.get(component):
            vocabulary = lit([str(value) for value in vocabularies[component]])
            encoded[label_col], decoded[component] = array_position(
                vocabulary, text
            ), get(vocabulary, col(label_col) - 1)
    columns = list(dict.fromkeys([*features, *encoded]))
    series = build_daily_series(
        stays,
        aggregate_stay_days(wide_chart.withColumns(encoded), columns),
        columns,
        settings.window,
        labels,
    )
    return one_hot(
        project_features(
            series.withColumns(decoded), [*ADMISSION_DAY_KEY, *labels], features
        ),
        vocabularies,
    )


def build_hourly_series(
    stays: DataFrame, wide_chart: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Aggregate the numeric wide chart to one row per admission and charted hour, without collapsing history."""
    with_hour = wide_chart.withColumn("record_hour", to_hour(wide_chart["record_time"]))
    stay_hours = last_non_null(
        with_hour, [*STAY_KEY, "record_hour"], charted(features), "record_time"
    )
    labelled = _merge_across_stays(
        stays, stay_hours, "record_hour", PANEL_LABELS, features
    )
    return project_features(
        _with_gcs_total(labelled, features),
        [*ADMISSION_KEY, "record_hour", *PANEL_LABELS],
        features,
    )


def impute_missing_values(
    panel: DataFrame, normal_values: Mapping[str, float] = NORMAL_VALUES
) -> DataFrame:
    """Forward-fill a numeric daily panel within each admission, then fill remaining nulls with normal values.

    `carried_count` and `default_count` hold the number of forward-filled and defaulted features per row.
    """
    window_spec = f"PARTITION BY {', '.join(ADMISSION_KEY)} ORDER BY record_date"
    feature_cols = {
        name: (quoted(name), quoted(f"_known_{name}")) for name in normal_values
    }
    with_last_known = panel.selectExpr(
        "*",
        *(
            f"last({original}, true) OVER ({window_spec}) AS {last_known}"
            for original, last_known in feature_cols.values()
        ),
    )
    carried_count_sql = " + ".join(
        f"int({original} IS NULL AND {last_known} IS NOT NULL)"
        for original, last_known in feature_cols.values()
    )
    default_count_sql = " + ".join(
        f"int({last_known} IS NULL)" for _, last_known in feature_cols.values()
    )
    imputed = with_last_known.withColumns(
        {
            name: coalesce(last_known, lit(float(normal_values[name])))
            for name, (_, last_known) in feature_cols.items()
        }
        | {
            "carried_count": expr(carried_count_sql),
            "default_count": expr(default_count_sql),
        }
    )
    return _with_gcs_total(imputed, panel.columns).drop(
        *(f"_known_{name}" for name in feature_cols)
    )


def _merge_across_stays(
    stays: DataFrame,
    stay_periods: DataFrame,
    period_col: str,
    labels: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Join stay labels and merge to one row per admission and period, preferring the later stay's non-null values.

    Ranking the stays first gives an integer ordering column, which allows a code-generated hash aggregate.
    """
    keys = [*ADMISSION_KEY, period_col]
    stay_order_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("icu_in"), "stay_id"
    )
    labelled = join_stay_events(stays, stay_periods, labels).withColumn(
        "stay_order", row_number().over(stay_order_window)
    )
    return last_non_null(labelled, keys, [*labels, *charted(features)], "stay_order")


def _with_gcs_total(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    """Recompute the GCS total from each row's components, which may have been charted at different times."""
    if GCS_TOTAL not in features:
        return panel
    return panel.withColumn(
        GCS_TOTAL,
        gcs_total(*(panel[component] for component in GCS_COMPONENTS)).try_cast("int"),
    )
