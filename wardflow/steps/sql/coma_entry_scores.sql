-- uses: valued_chart_rows
SELECT row_id, raw_value, label_score AS score
FROM valued_chart_rows
WHERE variable IN ('gcs_eye', 'gcs_motor', 'gcs_verbal')
