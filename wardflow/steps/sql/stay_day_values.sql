-- uses: wide_chart_events
SELECT
    patient_id, admission_id, stay_id, record_time::DATE AS record_date,
    arg_max(COLUMNS(* EXCLUDE (patient_id, admission_id, stay_id, record_time, gcs_total)), record_time)
FROM wide_chart_events
GROUP BY ALL
