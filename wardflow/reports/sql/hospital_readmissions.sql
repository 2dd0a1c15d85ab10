-- uses: timed_admissions, timed_patients
WITH linked AS (
    SELECT *, lead(admittime) OVER by_arrival AS next_arrival, lead(hadm_id) OVER by_arrival AS next_id
    FROM timed_admissions JOIN timed_patients USING (subject_id)
    WINDOW by_arrival AS (PARTITION BY subject_id ORDER BY admittime NULLS LAST, hadm_id)
)
SELECT
    subject_id AS patient_id, hadm_id AS admission_id,
    CASE WHEN next_arrival IS NOT NULL THEN next_id END AS next_admission_id,
    date_diff('second', dischtime, next_arrival) / 86400 AS days_to_next,
    coalesce(date_diff('second', dischtime, coalesce(next_arrival, dod)) BETWEEN 1 AND 30 * 86400, false)::INT
        AS readmission
FROM linked
