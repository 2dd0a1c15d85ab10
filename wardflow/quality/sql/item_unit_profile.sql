-- uses: valued_chart_rows
SELECT
    itemid, coalesce(valueuom, '') AS unit, variable, count(*) AS reading_count,
    min(reading) AS min_value, median(reading) AS median_value, max(reading) AS max_value
FROM valued_chart_rows
WHERE placed AND row_id = last_row_id AND reading IS NOT NULL
GROUP BY ALL
