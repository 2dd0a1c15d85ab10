-- uses: timed_admissions, timed_patients
SELECT subject_id AS patient_id, hadm_id AS admission_id, admittime AS admission_time, anchor_age, dod AS death_date
FROM timed_admissions JOIN timed_patients USING (subject_id)
