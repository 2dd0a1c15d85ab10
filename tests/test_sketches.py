"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_rows, run_sql
from wardflow.crosscheck import get_reference_sql
from wardflow.reports import jobs
from wardflow.reports.sketches import PERCENTILES, estimate_frequent_drugs


@pytest.fixture(params=["awkward_dir", "large_sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_error_bounds(spark, folder):
    _, exact_rows = run_sql(
        folder,
        """SELECT itemid, coalesce(year, 'all'), count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id)
        FROM (SELECT *, strftime(charttime, '%Y') AS year FROM chart_events WHERE charttime IS NOT NULL)
        GROUP BY itemid, ROLLUP (year)""",
    )
    for estimated, exact in zip(
        sorted(collect_rows(jobs.approx_cohort_counts(spark, folder))),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_approx_quantiles_within_error_bounds(spark, folder):
    readings_sql = get_reference_sql("normalized_readings")
    values = dict(
        run_sql(
            folder,
            f"SELECT variable, list(value ORDER BY value) FROM ({readings_sql}) GROUP BY 1",
        )[1]
    )
    rows = sorted(collect_rows(jobs.approx_feature_quantiles(spark, folder)))
    assert [row[:3] for row in rows] == [
        (name, p, len(values[name])) for name in sorted(values) for p in PERCENTILES
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[1]))
    for variable, percentile, count, estimate in rows:
        min_rank = bisect_left(values[variable], estimate) + 1
        max_rank = bisect_right(values[variable], estimate)
        tolerance = 0.002 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def assert_frequency_estimates(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    rows = collect_rows(estimates_df)
    assert {name for name, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for name, estimate, total_rows in rows:
        assert total_rows == total
        assert (
            0.004 * total
            <= exact_counts[name]
            <= estimate
            <= exact_counts[name] + 0.001 * total
        )


def test_approx_frequent_drugs_within_error_bounds(spark, folder):
    sql = "SELECT lower(trim(drug, ' ')) AS name, count(*) FROM prescriptions WHERE name != '' GROUP BY name"
    assert_frequency_estimates(
        jobs.approx_frequent_drugs(spark, folder), dict(run_sql(folder, sql)[1])
    )


def test_frequent_drugs_when_cardinality_exceeds_sketch_capacity(spark):
    drugs_df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        "string(CASE WHEN id % 200 < 20 THEN id % 200 WHEN id % 300 = 25 THEN 25 ELSE -id END) AS drug"
    )
    assert_frequency_estimates(
        estimate_frequent_drugs(drugs_df),
        dict(collect_rows(drugs_df.groupBy("drug").count())),
    )
