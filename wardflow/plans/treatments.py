"""Diagnoses, procedures and drugs, aligned to the admissions and dates of the feature tables.

Inputs are raw code tables with standardized ID columns. Lists hold only distinct codes or names, so their
length is bounded by the vocabulary size regardless of an admission's row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array

from wardflow.functions.codes import drug_name, record_id, versioned_code
from wardflow.keys import ADMISSION_KEY, ADMISSION_DAY_KEY
from wardflow.operators.dedup import sort_key
from wardflow.operators.frames import union_all
from wardflow.operators.joins import splittable_join
from wardflow.plans.cohort import semi_join_cohort


def extract_codes(billing: DataFrame) -> DataFrame:
    """Add `code` to diagnosis or procedure rows, dropping rows where it is null."""
    return billing.withColumn("code", versioned_code()).filter("code IS NOT NULL")


def extract_drug_names(prescriptions: DataFrame) -> DataFrame:
    """Add `drug_name` to prescriptions, dropping rows with a null or blank drug."""
    return prescriptions.filter("trim(drug) != ''").withColumn("drug_name", drug_name())


def aggregate_code_lists(
    cohort: DataFrame,
    diagnoses: DataFrame,
    procedures: DataFrame,
    prescriptions: DataFrame,
) -> DataFrame:
    """Collect each cohort admission's distinct codes in billing order and drugs in order of first use."""
    all_entries = union_all(
        [
            extract_codes(diagnoses).selectExpr(
                *ADMISSION_KEY, "'diagnosis' AS kind", "code AS entry", "seq_num"
            ),
            extract_codes(procedures).selectExpr(
                *ADMISSION_KEY, "'procedure' AS kind", "code AS entry", "seq_num"
            ),
            extract_drug_names(prescriptions).selectExpr(
                *ADMISSION_KEY, "'drug' AS kind", "drug_name AS entry", "starttime"
            ),
        ]
    )
    distinct_entries = all_entries.groupBy(*ADMISSION_KEY, "kind", "entry").agg(
        F.min("seq_num").alias("seq_num"), F.min("starttime").alias("starttime")
    )

    def collect_sorted_entries(kind: str) -> Column:
        sortable_entry = f"struct({sort_key('seq_num', 'starttime')} AS place, entry)"
        return expr(
            f"sort_array(collect_list({sortable_entry}) FILTER (WHERE kind = '{kind}')).entry AS {kind}_list"
        )

    cohort_entries = cohort.select(*ADMISSION_KEY).join(
        distinct_entries, ADMISSION_KEY, "left"
    )
    code_lists = cohort_entries.groupBy(*ADMISSION_KEY).agg(
        *map(collect_sorted_entries, ("diagnosis", "procedure", "drug"))
    )
    return code_lists.select(record_id().alias("record_id"), "*")


def build_daily_treatments(
    panel_days: DataFrame, prescriptions: DataFrame, procedures: DataFrame
) -> DataFrame:
    """List the active drugs and the procedures performed for each admission and date in `panel_days`.

    An admission has only a few panel days, so orders are joined to those and filtered by date range
    instead of being exploded into one row per active day.
    """
    valid_orders = extract_drug_names(prescriptions).filter("starttime <= stoptime")
    drug_intervals = valid_orders.selectExpr(
        *ADMISSION_KEY,
        "drug_name",
        "date(starttime) AS since",
        "date(stoptime) AS until",
    )
    procedure_intervals = extract_codes(procedures).selectExpr(
        *ADMISSION_KEY, "code", "chartdate AS since", "chartdate AS until"
    )
    treatments = union_all([drug_intervals, procedure_intervals]).distinct()
    panel_days = panel_days.select(*ADMISSION_DAY_KEY)
    active_treatments = splittable_join(treatments, panel_days, ADMISSION_KEY).filter(
        "record_date BETWEEN since AND until"
    )
    return (
        union_all([active_treatments, panel_days])
        .groupBy(*ADMISSION_DAY_KEY)
        .agg(
            sort_array(collect_set("drug_name")).alias("drug_list"),
            sort_array(collect_set("code")).alias("procedure_list"),
        )
    )


def build_cohort_baskets(df: DataFrame, cohort: DataFrame, item_col: str) -> DataFrame:
    """Return the distinct `item_col` values per cohort admission, as rows of `basket` (the record ID) and `item`."""
    cohort_rows = semi_join_cohort(df, cohort)
    return cohort_rows.select(
        record_id().alias("basket"), col(item_col).alias("item")
    ).distinct()
