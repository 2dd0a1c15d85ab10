-- uses: cohort_labels, cohort_diagnosis_codes, cohort_drug_names
SELECT
    code, drug_name, count(*) AS pair_count, code_count, drug_count,
    count(*) * (SELECT count(*) FROM cohort_labels) / (code_count * drug_count) AS lift
FROM (SELECT record_id, code, count(*) OVER (PARTITION BY code) AS code_count FROM cohort_diagnosis_codes)
JOIN (SELECT record_id, drug_name, count(*) OVER (PARTITION BY drug_name) AS drug_count FROM cohort_drug_names)
    USING (record_id)
GROUP BY code, drug_name, code_count, drug_count
HAVING count(*) >= 3
