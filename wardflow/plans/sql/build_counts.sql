-- uses: icu_stay_labels, wide_chart_events, daily_panel, clean_discharge_notes
-- uses: multimodal_panel, cohort_diagnoses, cohort_procedures, cohort_prescriptions
WITH members AS (
    SELECT 'icu_stay_labels' AS table_name, patient_id, admission_id FROM icu_stay_labels
    UNION ALL SELECT 'wide_chart_events', patient_id, admission_id FROM wide_chart_events
    UNION ALL SELECT 'daily_panel', patient_id, admission_id FROM daily_panel
    UNION ALL SELECT 'clean_discharge_notes', patient_id, admission_id FROM clean_discharge_notes
    UNION ALL SELECT 'multimodal_panel', patient_id, admission_id FROM multimodal_panel
    UNION ALL SELECT 'cohort_diagnoses', patient_id, admission_id FROM cohort_diagnoses
    UNION ALL SELECT 'cohort_procedures', patient_id, admission_id FROM cohort_procedures
    UNION ALL SELECT 'cohort_prescriptions', patient_id, admission_id FROM cohort_prescriptions
), names AS (
    SELECT unnest([
        'icu_stay_labels', 'wide_chart_events', 'daily_panel', 'clean_discharge_notes',
        'multimodal_panel', 'cohort_diagnoses', 'cohort_procedures', 'cohort_prescriptions'
    ]) AS table_name
)
SELECT
    table_name, count(patient_id) AS row_count,
    count(DISTINCT patient_id) AS patient_count, count(DISTINCT admission_id) AS admission_count
FROM names LEFT JOIN members USING (table_name)
GROUP BY table_name
