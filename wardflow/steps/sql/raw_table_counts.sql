WITH counts (table_name, row_count, patient_count, admission_count) AS (
    SELECT 'admissions', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM admissions
    UNION ALL
    SELECT 'icu_stays', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM icu_stays
    UNION ALL
    SELECT 'chart_events', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM chart_events
    UNION ALL
    SELECT 'discharge_notes', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM discharge_notes
    UNION ALL
    SELECT 'diagnosis_codes', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM diagnosis_codes
    UNION ALL
    SELECT 'procedure_codes', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM procedure_codes
    UNION ALL
    SELECT 'prescriptions', count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM prescriptions
)
SELECT * FROM counts
