-- uses: daily_panel
SELECT
    patient_id, admission_id, record_date, outcome, los_hours, readmission, age, sex,
    gcs_eye, gcs_motor, gcs_verbal, gcs_total
FROM daily_panel
