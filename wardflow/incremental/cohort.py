"""Incremental tables that are updated as admissions enter the merged cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from wardflow.functions.codes import record_id
from wardflow.incremental.chart import ChartChangeLog
from wardflow.incremental.state import StateTable, shard_by_patient
from wardflow.keys import ADMISSION_KEY, ID_COLUMN_RENAMES, STAY_KEY, STAY_DAY_KEY
from wardflow.operators.frames import quoted, union_all
from wardflow.operators.selection import filter_required_key
from wardflow.plans.cohort import build_cohort_extract, semi_join_cohort
from wardflow.session import run_concurrently
from wardflow.sources.dictionary import ItemDictionary


class IncrementalCohortExtract:
    """Extract of a raw code table for a cohort that grows as discharge notes arrive.

    `charted` lists the admissions that have a daily series; each enters the cohort with its first note.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, charted: DataFrame, codes: DataFrame
    ):
        self.charted = charted
        self.codes = codes
        self.cohort = StateTable(
            spark, f"{state_dir}/cohort", sharding=shard_by_patient()
        )
        self.table = StateTable(
            spark, f"{state_dir}/extract", sharding=shard_by_patient()
        )

    def backfill(self, notes: DataFrame, batch_id: int) -> None:
        """Append the code rows of admissions that `notes` adds to the cohort, tagged with `batch_id`.

        Each table skips the admissions it already contains, so retrying a run that failed between the
        two writes neither loses nor duplicates rows.
        """
        note_admissions = (
            notes.withColumnsRenamed(ID_COLUMN_RENAMES)
            .select(*ADMISSION_KEY)
            .distinct()
        )
        eligible = semi_join_cohort(note_admissions, self.charted)
        self.cohort.append(
            _find_missing_admissions(self.cohort, eligible).withColumn(
                "delivery", lit(batch_id)
            )
        )
        batch_admissions = self.cohort.read().filter(col("delivery") == batch_id)
        new_rows = build_cohort_extract(
            self.codes, _find_missing_admissions(self.table, batch_admissions)
        )
        self.table.append(new_rows.withColumn("delivery", lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the extract for the current cohort."""
        return self.table.read()


def _find_missing_admissions(table: StateTable, admissions: DataFrame) -> DataFrame:
    if not table.exists():
        return admissions
    return admissions.join(
        table.read().select(*ADMISSION_KEY).distinct(), ADMISSION_KEY, "left_anti"
    )


class CohortTable:
    """Admissions that have both readings and a discharge note, with counts and timestamps for each.

    Readings and notes may arrive in either order, with any delay between them. A correction that deletes
    an admission's only reading removes the admission from the cohort.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        stays: DataFrame,
        dictionary: ItemDictionary,
    ):
        self.spark = spark
        self.stays = stays
        self.log = ChartChangeLog(spark, state_dir, dictionary)
        self.days = StateTable(
            spark, f"{state_dir}/stay_day_counts", STAY_DAY_KEY, shard_by_patient()
        )
        self.notes = StateTable(
            spark, f"{state_dir}/note_ids", sharding=shard_by_patient()
        )
        self.table = StateTable(
            spark, f"{state_dir}/cohort_register", ADMISSION_KEY, shard_by_patient()
        )

    def merge(self, events: DataFrame, notes: DataFrame) -> None:
        """Merge raw chart events and raw discharge notes, either of which may be empty."""
        batch_dfs = run_concurrently(
            self.spark, lambda: self._add_events(events), lambda: self._add_notes(notes)
        )
        affected_keys = union_all(batch_dfs).select(*ADMISSION_KEY).distinct()
        stay_days = self.days.read(only=affected_keys).join(
            self.stays, STAY_KEY, "left_semi"
        )
        reading_stats = stay_days.groupBy(*ADMISSION_KEY).agg(
            F.sum("readings").alias("reading_count"),
            F.min("since").alias("first_reading_time"),
            F.max("until").alias("last_reading_time"),
        )
        note_stats = (
            self.notes.read(only=affected_keys)
            .groupBy(*ADMISSION_KEY)
            .agg(
                count_distinct("note_id").alias("note_count"),
                F.min("charttime").alias("first_note_time"),
            )
        )
        self.table.merge(
            reading_stats.join(note_stats, ADMISSION_KEY).select(
                record_id().alias("record_id"), "*"
            ),
            affected_keys,
        )

    def read(self) -> DataFrame:
        """Return the current cohort."""
        return self.table.read()

    def _add_events(self, events: DataFrame) -> DataFrame:
        affected_days, readings = self.log.add(events)
        daily_stats = readings.groupBy(*STAY_DAY_KEY).agg(
            expr(
                " + ".join(f"count({quoted(name)})" for name in self.log.variables)
            ).alias("readings"),
            F.min("record_time").alias("since"),
            F.max("record_time").alias("until"),
        )
        self.days.merge(daily_stats, affected_days)
        return affected_days

    def _add_notes(self, notes: DataFrame) -> DataFrame:
        valid_notes = filter_required_key(
            notes.withColumnsRenamed(ID_COLUMN_RENAMES), *ADMISSION_KEY
        )
        return self.notes.append(
            valid_notes.select(*ADMISSION_KEY, "note_id", "charttime")
        )
