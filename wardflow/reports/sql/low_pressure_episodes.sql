-- uses: normalized_readings
WITH runs AS (
    SELECT *, sum((value >= 65)::INT) OVER in_time AS run, lead(record_time) OVER in_time AS next_time
    FROM normalized_readings
    WHERE variable = 'mean_bp'
    WINDOW in_time AS (PARTITION BY patient_id, admission_id, stay_id ORDER BY record_time)
)
SELECT
    patient_id, admission_id, stay_id, min(record_time) AS start_time, max(record_time) AS end_time,
    count(*) AS reading_count, min(value) AS lowest_value, last(next_time ORDER BY record_time) AS recovery_time
FROM runs
WHERE value < 65
GROUP BY patient_id, admission_id, stay_id, run
