-- uses: timed_admissions
SELECT
    hadm_id AS admission_id, timed.subject_id AS patient_id, timed.admittime AS admission_time,
    timed.dischtime AS discharge_time, timed.deathtime AS death_time, admission_type, insurance
FROM admissions JOIN timed_admissions timed USING (hadm_id)
