"""Column display names, for exporting tables to downstream tools and users that expect them."""

from pyspark.sql import DataFrame

# Conventional column names from ICU benchmarks. Their misspellings ("Glascow") are preserved on purpose.
DISPLAY_NAMES = {
    "record_id": "RecordID",
    "patient_id": "PatientID",
    "admission_id": "AdmissionID",
    "stay_id": "StayID",
    "record_time": "RecordTime",
    "record_date": "RecordTime",
    "note_time": "NoteRecordTime",
    "admission_time": "AdmissionTime",
    "discharge_time": "DischargeTime",
    "death_time": "DeathTime",
    "icu_in": "ICUAdmissionTime",
    "icu_out": "ICUDischargeTime",
    "death_date": "DeathDate",
    "los_hours": "LOS",
    "in_unit_outcome": "InUnitOutcome",
    "in_hospital_outcome": "InHospitalOutcome",
    "age": "Age",
    "sex": "Sex",
    "readmission": "Readmission",
    "outcome": "Outcome",
    "text": "Text",
    "capillary_refill": "Capillary refill rate",
    "diastolic_bp": "Diastolic blood pressure",
    "fio2": "Fraction inspired oxygen",
    "gcs_eye": "Glascow coma scale eye opening",
    "gcs_motor": "Glascow coma scale motor response",
    "gcs_total": "Glascow coma scale total",
    "gcs_verbal": "Glascow coma scale verbal response",
    "glucose": "Glucose",
    "heart_rate": "Heart Rate",
    "height": "Height",
    "mean_bp": "Mean blood pressure",
    "oxygen_saturation": "Oxygen saturation",
    "respiratory_rate": "Respiratory rate",
    "systolic_bp": "Systolic blood pressure",
    "temperature": "Temperature",
    "weight": "Weight",
    "ph": "pH",
}

# Display name overrides for the legacy record system.
LEGACY_DISPLAY_NAMES = DISPLAY_NAMES | {
    "record_date": "RecordDate",
    "death_date": "DOD",
    "birth_date": "DOB",
    "sex": "Gender",
}


def with_display_names(df: DataFrame, legacy: bool = False) -> DataFrame:
    """Rename columns, including one-hot indicators, to their display names. Unmapped columns are unchanged."""
    display_names = LEGACY_DISPLAY_NAMES if legacy else DISPLAY_NAMES
    name_parts = (column.partition("->") for column in df.columns)
    return df.toDF(
        *(
            display_names.get(feature, feature) + separator + value
            for feature, separator, value in name_parts
        )
    )
