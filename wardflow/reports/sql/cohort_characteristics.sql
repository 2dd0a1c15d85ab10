-- uses: cohort_labels
SELECT
    cohort_group, count(record_id) AS admission_count, count(DISTINCT patient_id) AS patient_count,
    avg(sex) AS male_share, avg(readmission) AS readmission_rate,
    avg(age) AS mean_age, stddev_samp(age) AS stddev_age,
    quantile_cont(los_hours, 0.25) AS los_p25, quantile_cont(los_hours, 0.5) AS los_median,
    quantile_cont(los_hours, 0.75) AS los_p75
FROM (VALUES ('all', 0), ('all', 1), ('died', 1), ('survived', 0)) AS membership (cohort_group, outcome)
LEFT JOIN cohort_labels USING (outcome)
GROUP BY cohort_group
