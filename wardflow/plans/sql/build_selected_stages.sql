-- uses: daily_panel, clean_discharge_notes, multimodal_panel
-- uses: cohort_diagnoses, cohort_procedures, cohort_prescriptions
SELECT 1 AS call_no, 'icd' AS stage, 'failed' AS status, NULL::BIGINT AS row_count
UNION ALL SELECT 2, 'note', 'built', count(*) FROM clean_discharge_notes
UNION ALL SELECT 2, 'merge', 'skipped', NULL
UNION ALL SELECT 3, 'ehr', 'built', count(*) FROM daily_panel
UNION ALL SELECT 4, 'note', 'reused', count(*) FROM clean_discharge_notes
UNION ALL SELECT 4, 'merge', 'built', count(*) FROM multimodal_panel
UNION ALL SELECT 5, 'icd', 'built',
    (SELECT count(*) FROM cohort_diagnoses) + (SELECT count(*) FROM cohort_procedures)
    + (SELECT count(*) FROM cohort_prescriptions)
