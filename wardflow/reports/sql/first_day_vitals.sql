-- uses: normalized_readings, icu_stay_labels
SELECT
    patient_id, stay_id, variable, count(*) AS reading_count,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
    arg_min(value, record_time) AS first_value, arg_max(value, record_time) AS last_value
FROM normalized_readings JOIN icu_stay_labels USING (patient_id, admission_id, stay_id)
WHERE record_time >= icu_in AND record_time < icu_in + INTERVAL 24 HOURS
GROUP BY ALL
