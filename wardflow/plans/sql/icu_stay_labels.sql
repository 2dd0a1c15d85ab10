-- uses: timed_stays, timed_admissions, timed_patients
SELECT
    subject_id AS patient_id, hadm_id AS admission_id, stay_id,
    admittime AS admission_time, dischtime AS discharge_time, deathtime AS death_time,
    intime AS icu_in, outtime AS icu_out, dod AS death_date,
    CASE WHEN NOT isnan(los) THEN los * 24 END AS los_hours,
    coalesce(dod BETWEEN intime AND outtime OR deathtime BETWEEN intime AND outtime, false)::INT
        AS in_unit_outcome,
    coalesce(dod BETWEEN admittime AND dischtime OR deathtime BETWEEN admittime AND dischtime, false)::INT
        AS in_hospital_outcome,
    anchor_age AS age,
    coalesce(gender = 'M', false)::INT AS sex,
    coalesce(next_event > outtime AND next_event <= outtime + INTERVAL 720 HOURS, false)::INT AS readmission,
    greatest(in_unit_outcome, in_hospital_outcome) AS outcome
FROM (
    SELECT *, coalesce(lead(intime) OVER by_entry, dod) AS next_event
    FROM timed_stays
    JOIN timed_admissions USING (subject_id, hadm_id)
    JOIN timed_patients USING (subject_id)
    WINDOW by_entry AS (PARTITION BY subject_id ORDER BY intime NULLS LAST, stay_id)
)
