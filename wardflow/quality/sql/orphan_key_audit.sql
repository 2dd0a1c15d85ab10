WITH relations (child_table, parent_table) AS (VALUES
    ('admissions', 'patients'),
    ('icu_stays', 'admissions'),
    ('discharge_notes', 'admissions'),
    ('diagnosis_codes', 'admissions'),
    ('procedure_codes', 'admissions'),
    ('prescriptions', 'admissions'),
    ('chart_events', 'icu_stays'),
    ('legacy_admissions', 'legacy_patients'),
    ('legacy_notes', 'legacy_admissions')
), children (child_table, ids) AS (
    SELECT 'admissions', [subject_id] FROM admissions
    UNION ALL SELECT 'icu_stays', [subject_id, hadm_id] FROM icu_stays
    UNION ALL SELECT 'discharge_notes', [subject_id, hadm_id] FROM discharge_notes
    UNION ALL SELECT 'diagnosis_codes', [subject_id, hadm_id] FROM diagnosis_codes
    UNION ALL SELECT 'procedure_codes', [subject_id, hadm_id] FROM procedure_codes
    UNION ALL SELECT 'prescriptions', [subject_id, hadm_id] FROM prescriptions
    UNION ALL SELECT 'chart_events', [subject_id, hadm_id, stay_id] FROM chart_events
    UNION ALL SELECT 'legacy_admissions', [subject_id] FROM legacy_admissions
    UNION ALL SELECT 'legacy_notes', [subject_id, hadm_id] FROM legacy_notes
), parents (parent_table, ids, found) AS (
    SELECT 'patients', [subject_id], true FROM patients
    UNION SELECT 'admissions', [subject_id, hadm_id], true FROM admissions
    UNION SELECT 'icu_stays', [subject_id, hadm_id, stay_id], true FROM icu_stays
    UNION SELECT 'legacy_patients', [subject_id], true FROM legacy_patients
    UNION SELECT 'legacy_admissions', [subject_id, hadm_id], true FROM legacy_admissions
)
SELECT
    child_table, parent_table, count(ids) AS row_count,
    count(ids) FILTER (list_count(ids) < len(ids)) AS null_key_rows,
    count(ids) FILTER (list_count(ids) = len(ids) AND found IS NULL) AS orphan_rows,
    count(DISTINCT ids) FILTER (list_count(ids) = len(ids) AND found IS NULL) AS orphan_keys
FROM relations LEFT JOIN children USING (child_table) LEFT JOIN parents USING (parent_table, ids)
GROUP BY ALL
