-- uses: valued_chart_rows, normalized_readings
WITH keyed AS (SELECT * FROM valued_chart_rows WHERE placed),
steps (step_no, step, rows_left, patient_count) AS (
    SELECT 1, 'loaded', count(*), count(DISTINCT subject_id) FROM chart_events
    UNION ALL SELECT 2, 'mapped', count(*), count(DISTINCT patient_id) FROM valued_chart_rows
    UNION ALL SELECT 3, 'keyed', count(*), count(DISTINCT patient_id) FROM keyed
    UNION ALL SELECT 4, 'deduplicated', count(*), count(DISTINCT patient_id) FROM keyed WHERE row_id = last_row_id
    UNION ALL SELECT 5, 'valid', count(*), count(DISTINCT patient_id) FROM normalized_readings
)
SELECT
    step_no, step, rows_left,
    coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_removed, patient_count
FROM steps
