-- uses: normalized_readings
SELECT
    patient_id, admission_id, variable, record_date,
    count(*) AS reading_count, count(DISTINCT record_time::DATE)::INT AS observed_dates,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT *, record_time::DATE + unnest(range(7))::INT AS record_date FROM normalized_readings)
GROUP BY patient_id, admission_id, variable, record_date
HAVING max(record_time)::DATE = record_date
