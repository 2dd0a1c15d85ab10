-- uses: valued_chart_rows
SELECT patient_id, admission_id, stay_id, record_time, variable, reading AS value
FROM valued_chart_rows
WHERE placed AND row_id = last_row_id AND reading IS NOT NULL
