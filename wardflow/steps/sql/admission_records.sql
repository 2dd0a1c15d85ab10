SELECT subject_id AS patient_id, hadm_id AS admission_id, subject_id || '_' || hadm_id AS record_id FROM admissions
