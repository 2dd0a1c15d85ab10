-- uses: valued_chart_rows
SELECT row_id, variable, reading AS number, nullif(raw_value, '') AS text
FROM valued_chart_rows
WHERE variable IN ('gcs_eye', 'gcs_motor', 'gcs_verbal')
