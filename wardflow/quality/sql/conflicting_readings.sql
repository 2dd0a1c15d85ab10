-- uses: valued_chart_rows
SELECT
    patient_id, admission_id, stay_id, record_time, variable,
    count(*) AS entry_count, count(DISTINCT itemid) AS item_count,
    min(reading) AS min_value, max(reading) AS max_value, max(reading) FILTER (row_id = last_row_id) AS kept_value
FROM valued_chart_rows
WHERE placed
GROUP BY ALL
HAVING count(DISTINCT reading) + max((reading IS NULL)::INT) > 1
