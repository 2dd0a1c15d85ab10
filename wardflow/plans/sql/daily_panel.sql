-- uses: labelled_chart
SELECT
    patient_id, admission_id, max(day) AS record_date,
    arg_max(outcome, place) AS outcome,
    arg_max(los_hours, place) AS los_hours,
    arg_max(readmission, place) AS readmission,
    arg_max(age, place) AS age,
    arg_max(sex, place) AS sex,
    arg_max(capillary_refill, place) AS capillary_refill,
    arg_max(diastolic_bp, place) AS diastolic_bp,
    arg_max(fio2, place) AS fio2,
    arg_max(gcs_eye, place) AS gcs_eye,
    arg_max(gcs_motor, place) AS gcs_motor,
    try_cast(trunc(
        coalesce(arg_max(gcs_eye, place), 0)
        + coalesce(arg_max(gcs_motor, place), 0)
        + coalesce(arg_max(gcs_verbal, place), 0)
    ) AS INT) AS gcs_total,
    arg_max(gcs_verbal, place) AS gcs_verbal,
    arg_max(glucose, place) AS glucose,
    arg_max(heart_rate, place) AS heart_rate,
    arg_max(height, place) AS height,
    arg_max(mean_bp, place) AS mean_bp,
    arg_max(oxygen_saturation, place) AS oxygen_saturation,
    arg_max(respiratory_rate, place) AS respiratory_rate,
    arg_max(systolic_bp, place) AS systolic_bp,
    arg_max(temperature, place) AS temperature,
    arg_max(weight, place) AS weight,
    arg_max(ph, place) AS ph
FROM labelled_chart
GROUP BY patient_id, admission_id, least(day_rank, 8)
