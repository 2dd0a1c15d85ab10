-- uses: legacy_first_day_notes, legacy_demographics, legacy_labelled_notes
WITH members AS (
    SELECT 'legacy_first_day_notes' AS table_name, patient_id, admission_id FROM legacy_first_day_notes
    UNION ALL SELECT 'legacy_demographics', patient_id, admission_id FROM legacy_demographics
    UNION ALL SELECT 'legacy_labelled_notes', patient_id, admission_id FROM legacy_labelled_notes
), names AS (
    SELECT unnest([
        'legacy_first_day_notes', 'legacy_demographics', 'legacy_labelled_notes'
    ]) AS table_name
)
SELECT
    table_name, count(patient_id) AS row_count,
    count(DISTINCT patient_id) AS patient_count, count(DISTINCT admission_id) AS admission_count
FROM names LEFT JOIN members USING (table_name)
GROUP BY table_name
