-- uses: daily_panel
WITH measured AS (
    SELECT * EXCLUDE (outcome, los_hours, readmission, age, sex, gcs_total) FROM daily_panel
), carried AS (
    SELECT
        patient_id, admission_id, record_date,
        list_count([*COLUMNS(* EXCLUDE (patient_id, admission_id, record_date))]) AS own_values,
        last_value(COLUMNS(* EXCLUDE (patient_id, admission_id, record_date)) IGNORE NULLS)
            OVER (PARTITION BY patient_id, admission_id ORDER BY record_date) AS 'known_\0'
    FROM measured
)
SELECT
    patient_id, admission_id, record_date, outcome, los_hours, readmission, age, sex,
    coalesce(known_capillary_refill, 0) AS capillary_refill,
    coalesce(known_diastolic_bp, 59) AS diastolic_bp,
    coalesce(known_fio2, 0.21) AS fio2,
    coalesce(known_gcs_eye, 4) AS gcs_eye,
    coalesce(known_gcs_motor, 6) AS gcs_motor,
    try_cast(trunc(
        coalesce(known_gcs_eye, 4) + coalesce(known_gcs_motor, 6) + coalesce(known_gcs_verbal, 5)
    ) AS INT) AS gcs_total,
    coalesce(known_gcs_verbal, 5) AS gcs_verbal,
    coalesce(known_glucose, 128) AS glucose,
    coalesce(known_heart_rate, 86) AS heart_rate,
    coalesce(known_height, 170) AS height,
    coalesce(known_mean_bp, 77) AS mean_bp,
    coalesce(known_oxygen_saturation, 98) AS oxygen_saturation,
    coalesce(known_respiratory_rate, 19) AS respiratory_rate,
    coalesce(known_systolic_bp, 118) AS systolic_bp,
    coalesce(known_temperature, 36.6) AS temperature,
    coalesce(known_weight, 81) AS weight,
    coalesce(known_ph, 7.4) AS ph,
    (list_count([*COLUMNS('^known_')]) - own_values)::INT AS carried_count,
    (16 - list_count([*COLUMNS('^known_')]))::INT AS default_count
FROM daily_panel JOIN carried USING (patient_id, admission_id, record_date)
