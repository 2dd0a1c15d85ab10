-- uses: labelled_chart
SELECT
    patient_id, admission_id, count(DISTINCT day) AS observed_dates, min(day) AS first_date, max(day) AS last_date,
    max(day) FILTER (day_rank = 8) AS split_date,
    count(DISTINCT day) FILTER (day_rank > 8) AS folded_dates,
    count(*) FILTER (day_rank > 8) AS folded_rows
FROM labelled_chart
GROUP BY ALL
