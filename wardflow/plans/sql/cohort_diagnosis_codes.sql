-- uses: cohort_diagnoses
-- Each cohort admission's distinct diagnosis codes.
SELECT
    record_id, icd_version || ':' || trim(icd_code, ' ') AS code,
    min(seq_num) AS place, coalesce(bool_or(seq_num = 1), false) AS is_main
FROM cohort_diagnoses
WHERE icd_version IS NOT NULL AND trim(icd_code, ' ') != ''
GROUP BY ALL
