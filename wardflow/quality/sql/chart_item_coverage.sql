SELECT
    itemid, variable, label,
    CASE WHEN variable IS NULL THEN 'unmapped' WHEN count(row_id) = 0 THEN 'unused' ELSE 'mapped' END AS status,
    count(row_id) AS row_count, count(DISTINCT subject_id) AS patient_count, count(DISTINCT stay_id) AS stay_count,
    min(charttime) AS first_time, max(charttime) AS last_time
FROM chart_events FULL JOIN chart_items USING (itemid)
GROUP BY itemid, variable, label
