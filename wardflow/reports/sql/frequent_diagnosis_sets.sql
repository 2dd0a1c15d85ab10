-- uses: cohort_diagnosis_codes
WITH RECURSIVE total AS (SELECT count(DISTINCT record_id) AS n FROM cohort_diagnosis_codes),
grown (record_id, codes) AS (
    SELECT DISTINCT record_id, []::VARCHAR[] FROM cohort_diagnosis_codes
    UNION ALL
    SELECT record_id, list_append(codes, code)
    FROM grown JOIN cohort_diagnosis_codes USING (record_id)
    WHERE len(codes) = 0 OR code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= (SELECT greatest(3, n / 200) FROM total)
)
SELECT codes, len(codes)::INT AS set_size, count(*) AS admission_count, count(*) / (SELECT n FROM total) AS support
FROM grown
WHERE len(codes) > 0
GROUP BY codes
