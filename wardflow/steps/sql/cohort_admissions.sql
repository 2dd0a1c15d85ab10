-- uses: cohort_labels
SELECT patient_id, admission_id, admissions.* EXCLUDE (subject_id, hadm_id)
FROM admissions JOIN cohort_labels ON subject_id = patient_id AND hadm_id = admission_id
