-- uses: valued_chart_rows
SELECT
    charttime::DATE AS chart_date, coalesce(mapped.variable, 'unmapped') AS variable, count(*) AS entry_count,
    count(mapped.variable) FILTER (reading IS NULL) AS invalid_count,
    count(*) FILTER (chart_events.storetime > charttime + INTERVAL 24 HOURS) AS late_count
FROM chart_events LEFT JOIN valued_chart_rows mapped USING (row_id)
WHERE charttime IS NOT NULL
GROUP BY 1, 2
