"""Schemas of the raw tables. Readers resolve columns by name and never infer a schema.

Manually entered times are declared as strings because some are unparseable and their rows must be kept.
Codes are strings to preserve leading zeros.
"""

SCHEMAS = {
    "patients": "subject_id bigint, gender string, anchor_age int, anchor_year int, dod string",
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime string, dischtime string, deathtime string, "
        "admission_type string, insurance string"
    ),
    "icu_stays": (
        "stay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string, last_careunit string, "
        "intime string, outtime string, los double"
    ),
    "chart_events": (
        "row_id bigint, subject_id bigint, hadm_id bigint, stay_id bigint, caregiver_id bigint, "
        "charttime timestamp_ntz, storetime timestamp_ntz, itemid bigint, value string, valuenum double, "
        "valueuom string"
    ),
    "chart_items": "itemid bigint, variable string, label string, choices array<struct<text:string,score:int>>",
    "discharge_notes": (
        "note_id string, subject_id bigint, hadm_id bigint, note_type string, note_seq int, "
        "charttime timestamp_ntz, storetime timestamp_ntz, text string"
    ),
    "diagnosis_codes": "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version int",
    "procedure_codes": (
        "subject_id bigint, hadm_id bigint, seq_num int, chartdate date, icd_code string, icd_version int"
    ),
    "prescriptions": (
        "subject_id bigint, hadm_id bigint, pharmacy_id bigint, starttime timestamp_ntz, "
        "stoptime timestamp_ntz, drug_type string, drug string, gsn string, ndc string, "
        "dose_val_rx string, dose_unit_rx string, route string"
    ),
    "legacy_patients": "row_id bigint, subject_id bigint, gender string, dob string, dod string",
    "legacy_admissions": (
        "row_id bigint, subject_id bigint, hadm_id bigint, admittime string, dischtime string, "
        "deathtime string, admission_type string, diagnosis string"
    ),
    "legacy_notes": (
        "row_id bigint, subject_id bigint, hadm_id bigint, chartdate date, charttime timestamp_ntz, "
        "storetime timestamp_ntz, category string, description string, iserror string, text string"
    ),
}

# Manually entered time columns in both record systems, mapped to their names after parsing.
TIME_FIELDS = {
    "admittime": "admission_time",
    "dischtime": "discharge_time",
    "deathtime": "death_time",
    "intime": "icu_in",
    "outtime": "icu_out",
    "dob": "birth_date",
    "dod": "death_date",
}


def get_column_types(table: str, *names: str) -> dict[str, str]:
    """Map a raw table's column names to data types, limited to `names` if given."""
    column_types = dict(column.split(" ") for column in SCHEMAS[table].split(", "))
    return {name: column_types[name] for name in names} if names else column_types
