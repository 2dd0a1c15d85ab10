-- uses: valued_chart_rows
SELECT
    patient_id, record_time, admission_id, stay_id,
    arg_max(reading, row_id) FILTER (variable = 'capillary_refill') AS capillary_refill,
    arg_max(reading, row_id) FILTER (variable = 'diastolic_bp') AS diastolic_bp,
    arg_max(reading, row_id) FILTER (variable = 'fio2') AS fio2,
    arg_max(reading, row_id) FILTER (variable = 'gcs_eye') AS gcs_eye,
    arg_max(reading, row_id) FILTER (variable = 'gcs_motor') AS gcs_motor,
    coalesce(gcs_eye, 0) + coalesce(gcs_motor, 0)
        + coalesce(arg_max(reading, row_id) FILTER (variable = 'gcs_verbal'), 0) AS gcs_total,
    arg_max(reading, row_id) FILTER (variable = 'gcs_verbal') AS gcs_verbal,
    arg_max(reading, row_id) FILTER (variable = 'glucose') AS glucose,
    arg_max(reading, row_id) FILTER (variable = 'heart_rate') AS heart_rate,
    arg_max(reading, row_id) FILTER (variable = 'height') AS height,
    arg_max(reading, row_id) FILTER (variable = 'mean_bp') AS mean_bp,
    arg_max(reading, row_id) FILTER (variable = 'oxygen_saturation') AS oxygen_saturation,
    arg_max(reading, row_id) FILTER (variable = 'respiratory_rate') AS respiratory_rate,
    arg_max(reading, row_id) FILTER (variable = 'systolic_bp') AS systolic_bp,
    arg_max(reading, row_id) FILTER (variable = 'temperature') AS temperature,
    arg_max(reading, row_id) FILTER (variable = 'weight') AS weight,
    arg_max(reading, row_id) FILTER (variable = 'ph') AS ph
FROM valued_chart_rows
WHERE placed AND reading IS NOT NULL
GROUP BY patient_id, record_time, admission_id, stay_id
