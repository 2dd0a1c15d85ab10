"""Data quality checks on the keys and timestamps of patients, admissions and ICU stays."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from wardflow.functions.times import elapsed_seconds, parse_timestamp
from wardflow.keys import ADMISSION_KEY, PATIENT_KEY
from wardflow.operators.counts import filter_funnel
from wardflow.operators.frames import create_literal_df, union_all
from wardflow.operators.intervals import overlap_join
from wardflow.plans.stays import join_admission_patient, standardize

# The key columns of each parent table, and the parent of each child table.
PARENT_KEYS = {
    "patients": ["subject_id"],
    "admissions": ["subject_id", "hadm_id"],
    "icu_stays": ["subject_id", "hadm_id", "stay_id"],
    "legacy_patients": ["subject_id"],
    "legacy_admissions": ["subject_id", "hadm_id"],
}
PARENT_TABLES = {
    "admissions": "patients",
    "icu_stays": "admissions",
    "discharge_notes": "admissions",
    "diagnosis_codes": "admissions",
    "procedure_codes": "admissions",
    "prescriptions": "admissions",
    "chart_events": "icu_stays",
    "legacy_admissions": "legacy_patients",
    "legacy_notes": "legacy_admissions",
}

# Manually entered timestamp columns that the labels depend on.
LABEL_TIME_COLUMNS = {
    "patients": ["dod"],
    "admissions": ["admittime", "dischtime", "deathtime"],
    "icu_stays": ["intime", "outtime"],
    "legacy_patients": ["dob", "dod"],
    "legacy_admissions": ["admittime", "dischtime", "deathtime"],
}

DEATH_CONSISTENCY_CHECKS = {
    "no_death_date": "death_time IS NOT NULL AND death_date IS NULL",
    "no_death_time": "death_time IS NULL AND death_date BETWEEN admission_time AND discharge_time",
    "dates_differ": "date(death_time) != date(death_date)",
    "outside_admission": "death_time < admission_time OR death_time > discharge_time",
    "admitted_after_death": "date(admission_time) > date(death_date)",
}


def count_orphan_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count the rows of each child table whose foreign key is null or has no matching parent.

    `read_table` loads a raw table by name. All tables are reduced to their distinct keys in one shuffle
    before the join.
    """

    def select_keys(table: str, parent: str) -> DataFrame:
        parent_keys = PARENT_KEYS[parent]
        return read_table(table).selectExpr(
            f"'{table}' AS child_table",
            f"'{parent}' AS parent_table",
            *(
                key if key in parent_keys else f"0L AS {key}"
                for key in PARENT_KEYS["icu_stays"]
            ),
        )

    join_keys = ["parent_table", *PARENT_KEYS["icu_stays"]]
    children = union_all(select_keys(*relation) for relation in PARENT_TABLES.items())
    parents = union_all(select_keys(parent, parent) for parent in PARENT_KEYS).select(
        *join_keys
    )
    references = (
        children.groupBy("child_table", *join_keys)
        .agg(count("*").alias("rows"))
        .join(parents.distinct().withColumn("found", lit(True)), join_keys, "left")
        .withColumn(
            "complete", expr(" AND ".join(f"{name} IS NOT NULL" for name in join_keys))
        )
    )
    relations = create_literal_df(
        children.sparkSession,
        PARENT_TABLES.items(),
        "child_table string, parent_table string",
    )
    return (
        union_all([references, relations])
        .groupBy("child_table", "parent_table")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(rows) FILTER (WHERE NOT complete) AS null_key_rows"),
            expr("sum(rows) FILTER (WHERE complete AND found IS NULL) AS orphan_rows"),
            expr("count_if(complete AND found IS NULL) AS orphan_keys"),
        )
        .fillna(0)
    )


def profile_time_fields(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count the missing, full, date-only and unparseable values of each timestamp column, and report its range."""
    unpivoted = union_all(
        read_table(table)
        .unpivot([], columns, "column_name", "text")
        .withColumn("table_name", lit(table))
        for table, columns in LABEL_TIME_COLUMNS.items()
    )
    category_sql = """CASE WHEN text IS NULL OR text = '' THEN 'missing' WHEN time IS NULL THEN 'unreadable'
        WHEN contains(text, ':') THEN 'full' ELSE 'date_only' END"""
    parsed = unpivoted.withColumn("time", parse_timestamp(col("text"))).withColumn(
        "form", expr(category_sql)
    )
    table_columns = [
        (table, column)
        for table, columns in LABEL_TIME_COLUMNS.items()
        for column in columns
    ]
    all_fields = create_literal_df(
        unpivoted.sparkSession, table_columns, "table_name string, column_name string"
    )
    categories = ("missing", "full", "date_only", "unreadable")
    return (
        union_all([parsed, all_fields])
        .groupBy("table_name", "column_name")
        .agg(
            *(
                expr(f"count_if(form = '{name}') AS {name}_count")
                for name in categories
            ),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def find_death_conflicts(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per admission and failed check in `DEATH_CONSISTENCY_CHECKS`."""
    violations = array(
        *(
            when(expr(condition), name)
            for name, condition in DEATH_CONSISTENCY_CHECKS.items()
        )
    )
    checked = join_admission_patient(admissions, patients).select(
        *ADMISSION_KEY, explode(violations).alias("problem"), "death_time", "death_date"
    )
    return checked.filter("problem IS NOT NULL")


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Find overlapping pairs of raw ICU stays for each patient. A shared endpoint is not an overlap."""
    stay_columns = ["admission_id", "stay_id", "icu_in", "icu_out"]
    left = standardize(stays).select(*PATIENT_KEY, *stay_columns)
    right = left.withColumnsRenamed({name: f"other_{name}" for name in stay_columns})
    pairs = overlap_join(
        left,
        right,
        PATIENT_KEY,
        ("icu_in", "icu_out"),
        ("other_icu_in", "other_icu_out"),
        2,
    )
    return pairs.filter("stay_id < other_stay_id").select(
        "patient_id",
        "stay_id",
        "other_stay_id",
        elapsed_seconds(col("overlap_start"), col("overlap_end"))
        .cast("long")
        .alias("overlap_seconds"),
        expr("admission_id = other_admission_id AS same_admission"),
    )


def compute_cohort_attrition(
    admissions: DataFrame,
    patients: DataFrame,
    stays: DataFrame,
    chart_records: DataFrame,
    notes: DataFrame,
) -> DataFrame:
    """Count the admissions and patients remaining after each cohort inclusion criterion.

    All inputs must have the standardized ID columns; no other columns are read.
    """
    sources = {
        "admitted": admissions,
        "icu_stay": stays,
        "charted": chart_records,
        "noted": notes,
    }
    tagged = union_all(
        df.selectExpr(*ADMISSION_KEY, f"true AS {name}") for name, df in sources.items()
    )
    flags = tagged.groupBy(*ADMISSION_KEY).agg(
        *(F.max(name).alias(name) for name in sources)
    )
    flag_counts = flags.groupBy(*PATIENT_KEY, *sources).count()
    joined = flag_counts.join(
        patients.selectExpr(*PATIENT_KEY, "true AS known_patient"), PATIENT_KEY, "left"
    )
    steps = {
        name: joined[name]
        for name in ("admitted", "known_patient", "icu_stay", "charted", "noted")
    }
    return filter_funnel(
        joined, steps, dict.fromkeys(steps, joined["count"]), patient="patient_id"
    ).selectExpr(
        "step_no",
        "step",
        "rows_left AS admission_count",
        "patient_count",
        "rows_removed AS admissions_lost",
    )
