SELECT
    subject_id AS patient_id, hadm_id AS admission_id, chartdate AS record_date, charttime AS record_time,
    row_id, category, iserror, text
FROM legacy_notes
