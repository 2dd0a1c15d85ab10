"""The key columns of each grain: a patient has admissions, which have ICU stays, which have readings."""

PATIENT_KEY = ["patient_id"]
ADMISSION_KEY = [*PATIENT_KEY, "admission_id"]
ADMISSION_DAY_KEY = [*ADMISSION_KEY, "record_date"]
STAY_KEY = [*ADMISSION_KEY, "stay_id"]
STAY_DAY_KEY = [*STAY_KEY, "record_date"]
STAY_TIME_KEY = [*STAY_KEY, "record_time"]
READING_KEY = [*STAY_TIME_KEY, "variable"]

# Maps the source systems' id column names to the names used in all derived tables.
ID_COLUMN_RENAMES = {"subject_id": "patient_id", "hadm_id": "admission_id"}
