-- uses: cohort_labels
SELECT patient_id, admission_id, procedure_codes.* EXCLUDE (subject_id, hadm_id), record_id
FROM procedure_codes JOIN cohort_labels ON subject_id = patient_id AND hadm_id = admission_id
