-- uses: timed_admissions, timed_patients
SELECT * FROM (
    SELECT
        subject_id AS patient_id, hadm_id AS admission_id,
        unnest([
            CASE WHEN deathtime IS NOT NULL AND dod IS NULL THEN 'no_death_date' END,
            CASE WHEN deathtime IS NULL AND dod >= admittime AND dod <= dischtime THEN 'no_death_time' END,
            CASE WHEN deathtime::DATE != dod::DATE THEN 'dates_differ' END,
            CASE WHEN deathtime < admittime OR deathtime > dischtime THEN 'outside_admission' END,
            CASE WHEN admittime::DATE > dod::DATE THEN 'admitted_after_death' END
        ]) AS problem,
        deathtime AS death_time, dod AS death_date
    FROM timed_admissions JOIN timed_patients USING (subject_id)
)
WHERE problem IS NOT NULL
