-- uses: timed_legacy_admissions, timed_legacy_patients
SELECT
    subject_id AS patient_id, hadm_id AS admission_id, admittime AS admission_time,
    dischtime AS discharge_time, deathtime AS death_time, dod AS death_date,
    coalesce(gender = 'M', false)::INT AS sex,
    dob AS birth_date,
    coalesce(dod BETWEEN admittime AND dischtime OR deathtime BETWEEN admittime AND dischtime, false)::INT
        AS in_hospital_outcome,
    if(year(admittime) - year(dob) NOT BETWEEN 1 AND 89, 90, year(admittime) - year(dob))::INT AS age
FROM timed_legacy_admissions
JOIN (SELECT DISTINCT subject_id, gender, dob, dod FROM timed_legacy_patients) USING (subject_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY subject_id, hadm_id)
