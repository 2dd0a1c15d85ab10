-- uses: legacy_labelled_notes, cohort_labels, clean_discharge_notes
SELECT
    'legacy' AS source, record_id, patient_id, admission_id, age, sex,
    in_hospital_outcome AS outcome, record_date AS note_date, text
FROM legacy_labelled_notes
UNION ALL
SELECT 'current', record_id, patient_id, admission_id, if(age > 90, 90, age), sex, outcome, record_time::DATE, text
FROM cohort_labels JOIN clean_discharge_notes USING (patient_id, admission_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY record_time NULLS LAST, text) = 1
