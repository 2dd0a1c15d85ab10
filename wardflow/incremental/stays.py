"""Stay labels updated incrementally from batches of ICU stays."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.features import Settings
from wardflow.incremental.state import StateTable, shard_by_patient
from wardflow.keys import PATIENT_KEY
from wardflow.operators.frames import union_all
from wardflow.plans.stays import (
    LABEL_COLUMNS,
    join_stay_context,
    add_readmission_label,
    add_stay_outcomes,
)


class StayLabelTable:
    """Incrementally maintained table of labelled stays.

    A new stay can set or clear the previous stay's readmission label, so all stays of the affected
    patients are relabelled. The stored rows have all the required columns, so no raw history is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        horizon_days: int = Settings.horizon_days,
    ):
        self.horizon_days = horizon_days
        self.table = StateTable(
            spark,
            f"{state_dir}/current_stay_labels",
            [*PATIENT_KEY, "stay_id"],
            shard_by_patient(),
        )

    def merge(
        self, stays: DataFrame, admissions: DataFrame, patients: DataFrame
    ) -> None:
        """Upsert a batch of stays by `stay_id`. An existing stay is replaced even if its patient id has changed."""
        settings = {"horizon_days": self.horizon_days}
        incoming_stays = add_stay_outcomes(
            join_stay_context(stays, admissions, patients)
        )
        if not self.table.exists():
            self.table.replace(self._label(incoming_stays), settings)
            return
        if self.table.settings() != settings:
            raise ValueError(
                f"{self.table.path} was labelled with {self.table.settings()}, not {settings}"
            )

        incoming_ids = stays.select("stay_id")
        replaced_stays = self.table.read(only=incoming_ids)
        affected_patients = union_all(
            [
                stays.selectExpr("subject_id AS patient_id"),
                replaced_stays.select(*PATIENT_KEY),
            ]
        ).distinct()
        other_stays = self.table.read(only=affected_patients).join(
            incoming_ids, "stay_id", "left_anti"
        )
        self.table.merge(
            self._label(union_all([incoming_stays, other_stays])), replaced_stays
        )

    def read(self) -> DataFrame:
        """Return the current labelled stays."""
        return self.table.read()

    def _label(self, stays: DataFrame) -> DataFrame:
        return add_readmission_label(stays, self.horizon_days).selectExpr(
            *LABEL_COLUMNS
        )
