-- uses: wide_chart_events
SELECT patient_id, admission_id, stay_id, record_time, gcs_eye, gcs_motor, gcs_verbal, gcs_total
FROM wide_chart_events
