"""Merged table of daily series and discharge notes, updated incrementally from both sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardflow.incremental.chart import PanelTable
from wardflow.incremental.state import StateTable, shard_by_patient
from wardflow.keys import ADMISSION_KEY
from wardflow.operators.frames import union_all
from wardflow.operators.selection import filter_required_key
from wardflow.plans.cohort import clean_notes, merge_panel_and_notes
from wardflow.session import run_concurrently
from wardflow.sources.dictionary import ItemDictionary
from wardflow.sources.scratch import materialize


class MergedPanelTable:
    """Daily panel merged with discharge notes for a static table of labelled `stays`.

    All rows of an admission are replaced together, because an earlier day or note can change which row
    holds the admission's single note text.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        stays: DataFrame,
        dictionary: ItemDictionary,
    ):
        self.spark = spark
        self.panel = PanelTable(spark, state_dir, stays, dictionary)
        self.notes = StateTable(
            spark,
            f"{state_dir}/delivered_notes",
            [*ADMISSION_KEY, "delivery"],
            shard_by_patient(),
        )
        self.table = StateTable(
            spark,
            f"{state_dir}/current_multimodal_panel",
            ADMISSION_KEY,
            shard_by_patient(),
        )

    def merge(self, events: DataFrame, notes: DataFrame, batch_id: int) -> None:
        """Merge raw chart events and raw discharge notes, either of which may be empty.

        Notes are not deduplicated, so only `batch_id` distinguishes a retried merge from new duplicates.
        """
        batch_dfs = run_concurrently(
            self.spark,
            lambda: self.panel.merge(events),
            lambda: self._add_notes(notes, batch_id),
        )
        affected_keys = materialize(
            union_all(batch_dfs).select(*ADMISSION_KEY).distinct()
        )
        panel, notes = run_concurrently(
            self.spark,
            lambda: materialize(self.panel.table.read(only=affected_keys)),
            lambda: materialize(self.notes.read(only=affected_keys).drop("delivery")),
        )
        self.table.merge(merge_panel_and_notes(panel, notes), affected_keys)

    def read(self) -> DataFrame:
        """Return the current merged table."""
        return self.table.read()

    def _add_notes(self, notes: DataFrame, batch_id: int) -> DataFrame:
        cleaned_notes = filter_required_key(clean_notes(notes), *ADMISSION_KEY)
        self.notes.merge(
            cleaned_notes.withColumn("delivery", lit(batch_id).cast("long"))
        )
        return cleaned_notes.select(*ADMISSION_KEY)
