-- uses: valued_chart_rows
SELECT
    patient_id, record_time, admission_id, stay_id,
    max(reading) FILTER (variable = 'capillary_refill') AS capillary_refill,
    max(reading) FILTER (variable = 'diastolic_bp') AS diastolic_bp,
    max(reading) FILTER (variable = 'fio2') AS fio2,
    max(raw_value) FILTER (variable = 'gcs_eye') AS gcs_eye,
    max(raw_value) FILTER (variable = 'gcs_motor') AS gcs_motor,
    coalesce(max(label_score) FILTER (variable = 'gcs_eye'), 0)
        + coalesce(max(label_score) FILTER (variable = 'gcs_motor'), 0)
        + coalesce(max(label_score) FILTER (variable = 'gcs_verbal'), 0) AS gcs_total,
    max(raw_value) FILTER (variable = 'gcs_verbal') AS gcs_verbal,
    max(reading) FILTER (variable = 'glucose') AS glucose,
    max(reading) FILTER (variable = 'heart_rate') AS heart_rate,
    max(reading) FILTER (variable = 'height') AS height,
    max(reading) FILTER (variable = 'mean_bp') AS mean_bp,
    max(reading) FILTER (variable = 'oxygen_saturation') AS oxygen_saturation,
    max(reading) FILTER (variable = 'respiratory_rate') AS respiratory_rate,
    max(reading) FILTER (variable = 'systolic_bp') AS systolic_bp,
    max(reading) FILTER (variable = 'temperature') AS temperature,
    max(reading) FILTER (variable = 'weight') AS weight,
    max(reading) FILTER (variable = 'ph') AS ph
FROM valued_chart_rows
WHERE placed AND row_id = last_row_id
    AND if(variable IN ('gcs_eye', 'gcs_motor', 'gcs_verbal'), raw_value != '', reading IS NOT NULL)
GROUP BY patient_id, record_time, admission_id, stay_id
