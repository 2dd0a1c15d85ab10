-- uses: normalized_readings
SELECT
    patient_id, record_time, admission_id, stay_id,
    max(value) FILTER (variable = 'capillary_refill') AS capillary_refill,
    max(value) FILTER (variable = 'diastolic_bp') AS diastolic_bp,
    max(value) FILTER (variable = 'fio2') AS fio2,
    max(value) FILTER (variable = 'gcs_eye') AS gcs_eye,
    max(value) FILTER (variable = 'gcs_motor') AS gcs_motor,
    coalesce(max(value) FILTER (variable = 'gcs_eye'), 0)
        + coalesce(max(value) FILTER (variable = 'gcs_motor'), 0)
        + coalesce(max(value) FILTER (variable = 'gcs_verbal'), 0) AS gcs_total,
    max(value) FILTER (variable = 'gcs_verbal') AS gcs_verbal,
    max(value) FILTER (variable = 'glucose') AS glucose,
    max(value) FILTER (variable = 'heart_rate') AS heart_rate,
    max(value) FILTER (variable = 'height') AS height,
    max(value) FILTER (variable = 'mean_bp') AS mean_bp,
    max(value) FILTER (variable = 'oxygen_saturation') AS oxygen_saturation,
    max(value) FILTER (variable = 'respiratory_rate') AS respiratory_rate,
    max(value) FILTER (variable = 'systolic_bp') AS systolic_bp,
    max(value) FILTER (variable = 'temperature') AS temperature,
    max(value) FILTER (variable = 'weight') AS weight,
    max(value) FILTER (variable = 'ph') AS ph
FROM normalized_readings
GROUP BY patient_id, record_time, admission_id, stay_id
