-- uses: cohort_diagnosis_codes
WITH RECURSIVE counted AS (
    SELECT record_id, code, count(*) OVER (PARTITION BY code) AS admission_count FROM cohort_diagnosis_codes
), links AS (
    SELECT a.code AS near, b.code AS far
    FROM counted a JOIN counted b USING (record_id)
    GROUP BY a.code, b.code, a.admission_count, b.admission_count
    HAVING count(*) >= 3 AND 10 * count(*) >= a.admission_count + b.admission_count - count(*)
), reach (code, admission_count, reached) AS (
    SELECT code, admission_count, code FROM counted
    UNION
    SELECT code, admission_count, far FROM reach JOIN links ON near = reached
)
SELECT code, admission_count, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL
