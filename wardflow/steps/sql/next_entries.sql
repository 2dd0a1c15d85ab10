-- uses: timed_stays
SELECT
    subject_id AS patient_id, stay_id, intime AS icu_in,
    lead(intime) OVER (PARTITION BY subject_id ORDER BY intime NULLS LAST, stay_id) AS next_icu_in
FROM timed_stays
