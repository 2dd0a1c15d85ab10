-- uses: cohort_labels, cohort_diagnosis_codes
SELECT
    code, count(*) AS admission_count, count(*) FILTER (is_main) AS main_count,
    count(*) / (SELECT count(*) FROM cohort_labels) AS prevalence,
    avg(outcome) AS mortality_rate, avg(readmission) AS readmission_rate
FROM cohort_diagnosis_codes JOIN cohort_labels USING (record_id)
GROUP BY code
