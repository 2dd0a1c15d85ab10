-- uses: valued_chart_rows
SELECT
    itemid, variable, raw_value AS value_text, known_label AS known, label_score AS score,
    count(*) AS row_count,
    count(*) FILTER (valuenum IS NULL OR NOT isfinite(valuenum)) AS no_number_count,
    count(*) FILTER (isfinite(valuenum) AND valuenum IS DISTINCT FROM label_score) AS mismatch_count
FROM valued_chart_rows
WHERE variable IN ('gcs_eye', 'gcs_motor', 'gcs_verbal') AND raw_value != ''
GROUP BY ALL
