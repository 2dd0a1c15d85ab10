"""Tests for the physical plan properties that determine whether jobs scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, rand, spark_partition_id, to_date

from tests.support import get_executed_plan, session_settings
from wardflow.__main__ import JOBS
from wardflow.incremental.state import StateTable
from wardflow.keys import ADMISSION_KEY
from wardflow.models.diagnosis import suggest_codes
from wardflow.models.phenotypes import (
    RANK_COLUMNS,
    find_nearest_stays,
    compute_vital_ranks,
)
from wardflow.operators import nearest
from wardflow.operators.dedup import mask_except_first_row
from wardflow.operators.graph import large_star, small_star
from wardflow.operators.ordered import (
    add_next_start,
    add_running_aggregates,
    sort_records,
)
from wardflow.plans.build import open_study
from wardflow.plans.chart import (
    extract_chart_entries,
    find_stays_with_readings,
    pivot_chart_events,
)
from wardflow.plans.cohort import merge_panel_and_notes, semi_join_cohort
from wardflow.plans.legacy import build_first_day_documents
from wardflow.plans.panel import build_one_hot_series
from wardflow.plans.treatments import build_daily_treatments
from wardflow.reports.vitals import join_readings_asof_order_start
from wardflow.sources.scratch import materialize

# Simulate cluster-scale data: disable automatic broadcast joins and lower the thresholds for splitting skewed partitions.
CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "2000",
}
ROW_COUNT = 40_000


@pytest.fixture(autouse=True)
def cluster(spark):
    with session_settings(spark, CLUSTER_CONF):
        yield


@pytest.fixture(scope="module")
def study(spark, awkward_dir):
    return open_study(spark, awkward_dir)


@pytest.fixture(scope="module")
def panel(study):
    return materialize(study.daily_panel())


@pytest.fixture
def one_admission(spark, panel):
    """Return skewed data: hourly rows that all belong to a single admission in the panel."""
    patient_id, admission_id = panel.select(*ADMISSION_KEY).first()
    return spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        f"{patient_id}L + id div {ROW_COUNT} AS patient_id",
        f"{admission_id}L + id div {ROW_COUNT} AS admission_id",
        "timestamp_ntz'2150-01-01' + make_dt_interval(0, int(id)) AS time",
    )


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = (
        df.select(spark_partition_id(), F.hash(*df.columns)).toArrow()[0].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_one_hot_series_avoids_sort_aggregate_after_pivot(study):
    wide_df = materialize(
        pivot_chart_events(study.entries(), study.dictionary, one_hot=True)
    )
    assert "SortAggregate" not in get_executed_plan(
        build_one_hot_series(study.stay_labels(), wide_df, study.dictionary)
    )


def test_panel_scans_chart_events_once_with_pushdown_and_column_pruning(study):
    plan = get_executed_plan(study.daily_panel())
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "chart_events" in line
    ]
    assert "In(itemid" in scan and "IsNotNull(charttime)" in scan
    assert not re.search("caregiver_id|storetime|valueuom", scan)
    assert plan.count("BroadcastExchange") == 1
    assert not re.search(
        "Python|SortAggregate|SinglePartition|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "chart_event_funnel",
        "item_unit_profile",
        "low_pressure_episodes",
        "readings_outside_stay",
        "vitals_before_prescription",
    ],
)
def test_reports_scan_chart_events_once(spark, awkward_dir, name):
    plan = get_executed_plan(JOBS[name](spark, awkward_dir))
    assert len(re.findall("FileScan.*chart_events", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_note_filter_funnel_prunes_text_column(spark, awkward_dir):
    assert "text" not in get_executed_plan(
        JOBS["note_filter_funnel"](spark, awkward_dir)
    )


def test_pivot_distributes_single_stay_across_partitions(study, one_admission):
    events_df = one_admission.selectExpr(
        "id AS row_id",
        "patient_id AS subject_id",
        "admission_id AS hadm_id",
        "1L AS stay_id",
        "time AS charttime",
        "1 + id % 3 AS itemid",
        "'70' AS value",
        "70D AS valuenum",
    )
    assert (
        get_max_partition_fraction(
            pivot_chart_events(
                extract_chart_entries(events_df, study.dictionary), study.dictionary
            )
        )
        < 0.2
    )


def test_ordered_operators_distribute_skewed_key_across_partitions(one_admission):
    skewed_df = one_admission.repartition(*ADMISSION_KEY)
    assert (
        get_max_partition_fraction(
            add_running_aggregates(
                skewed_df,
                ADMISSION_KEY,
                ["time"],
                to_date("time"),
                "sum",
                {"so_far": lit(1)},
            )
        )
        < 0.2
    )
    assert (
        get_max_partition_fraction(
            add_next_start(skewed_df, ADMISSION_KEY, "time", "id")
        )
        < 0.3
    )


def test_sorting_and_ranking_distribute_ties_across_partitions(one_admission):
    assert get_max_partition_fraction(sort_records(one_admission, ADMISSION_KEY)) < 0.3
    duplicates_df = one_admission.selectExpr(
        *ADMISSION_KEY, "string(patient_id) AS text"
    )
    assert (
        get_max_partition_fraction(
            mask_except_first_row(duplicates_df, ADMISSION_KEY, "text", ["text"])
        )
        < 0.5
    )


def test_state_table_filters_keys_before_resolving_merges(spark, panel, tmp_path):
    table = StateTable(spark, str(tmp_path), ADMISSION_KEY)
    table.merge(panel)
    table.merge(panel)
    plan = get_executed_plan(table.read(only=panel.select(*ADMISSION_KEY)))
    assert plan.index("Window") < plan.index("LeftSemi")


def test_joins_split_skewed_partitions(study, panel, one_admission):
    notes_df = one_admission.selectExpr(
        *ADMISSION_KEY, "time AS record_time", "'made up' AS text"
    )
    orders_df = one_admission.selectExpr(
        *ADMISSION_KEY, "id AS pharmacy_id", "string(id) AS drug", "time AS stoptime"
    )
    orders_df = orders_df.withColumn(
        "starttime", expr("least(stoptime, timestamp_ntz'2150-01-01')")
    )
    for joined_df in (
        semi_join_cohort(one_admission, panel.select(*ADMISSION_KEY).distinct())
        .groupBy(*ADMISSION_KEY)
        .max("id"),
        merge_panel_and_notes(panel, notes_df).where(
            "hour(note_time) > 21 + day(record_date)"
        ),
        join_readings_asof_order_start(
            orders_df, study.readings("heart_rate"), ["heart_rate"]
        ),
        build_daily_treatments(panel, orders_df, study.keyed("procedure_codes")),
    ):
        assert "skew=true" in get_executed_plan(joined_df)


def test_skew_join_applies_to_stay_word_and_value_keys(spark, one_admission):
    entries_df = one_admission.selectExpr(
        *ADMISSION_KEY,
        "patient_id AS stay_id",
        "time AS record_time",
        "id AS row_id",
        "'heart_rate' AS variable",
        f"if(id < {ROW_COUNT - 1}, 70D, NULL) AS value",
    )
    texts_df = one_admission.selectExpr("string(id) AS record_id", "'cough' AS text")
    weights_df = materialize(
        spark.range(1).selectExpr(
            "'cough' AS word", "'a' AS code", "id AS weight", "id AS records"
        )
    )
    vitals_df = entries_df.selectExpr(
        "row_id AS stay_id", "variable", "70D AS last_value"
    )
    for joined_df in (
        find_stays_with_readings(entries_df),
        suggest_codes(weights_df, texts_df),
        compute_vital_ranks(vitals_df),
    ):
        assert "skew=true" in get_executed_plan(joined_df)


def test_only_gcs_rows_use_sort_aggregate(study):
    plan = get_executed_plan(
        pivot_chart_events(study.entries(), study.dictionary, one_hot=True)
    )
    numeric_plan, label_plan, _ = re.split("FileScan.*chart_events.*", plan)
    assert "HashAggregate" in numeric_plan and "SortAggregate" not in numeric_plan
    assert "SortAggregate" in label_plan and "heart_rate" not in label_plan


def get_shuffle_write_bytes(df) -> int:
    """Execute `df` and return the total uncompressed bytes written by its shuffles."""

    def sum_shuffle_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def test_merge_panel_and_notes_shuffles_note_text_once(panel):
    admissions_df = panel.select(*ADMISSION_KEY).distinct()
    notes_df = admissions_df.selectExpr(
        "*", "timestamp_ntz'2150-01-01' AS record_time", "repeat('x', 500000) AS text"
    )
    shuffle_ratio = get_shuffle_write_bytes(
        merge_panel_and_notes(panel, materialize(notes_df))
    ) / (500_000 * admissions_df.count())
    assert 1 < shuffle_ratio < 1.1


def test_excluded_note_text_is_not_shuffled(one_admission):
    notes_df = one_admission.where("id < 100").selectExpr(
        "id AS row_id",
        "patient_id AS subject_id",
        "admission_id AS hadm_id",
        "date(time) AS chartdate",
        "time AS charttime",
        "if(id % 2 = 0, 'Nursing', 'Radiology') AS category",
        "if(id > 0 AND id % 2 = 0, '1', NULL) AS iserror",
        "repeat('x', if(id = 0, 1, 100000)) AS text",
    )
    assert (
        0
        < get_shuffle_write_bytes(build_first_day_documents(materialize(notes_df)))
        < 100_000
    )


@pytest.mark.parametrize(
    ("step", "high", "low"),
    [
        (large_star, "id + 1", f"id div {ROW_COUNT}"),
        (small_star, f"{ROW_COUNT} + id div {ROW_COUNT}", "id"),
    ],
)
def test_skew_join_applies_to_high_degree_vertex(one_admission, step, high, low):
    edges_df = materialize(one_admission.selectExpr(f"{high} AS high", f"{low} AS low"))
    assert "skew=true" in get_executed_plan(step(edges_df))


def test_find_nearest_stays_avoids_broadcast_even_for_small_inputs(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(nearest, "materialize", capture_plan_and_materialize)
    stays_df = spark.range(200).selectExpr(
        "id AS stay_id", "id div 2 AS patient_id", "int(id % 2) AS outcome"
    )
    ranks_df = stays_df.select(
        "stay_id", *(rand(seed).alias(name) for seed, name in enumerate(RANK_COLUMNS))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        neighbors_df = capture_plan_and_materialize(
            find_nearest_stays(ranks_df, stays_df)
        )
    assert neighbors_df.count() == 2000 and any(
        "Generate explode" in plan for plan in plans
    )
    assert not any("BroadcastExchange" in plan for plan in plans)
