-- uses: panel_values
SELECT
    feature, outcome, days_back::INT AS days_back, count(*) AS value_count, avg(value) AS mean_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS p75
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY patient_id, admission_id ORDER BY record_date DESC) - 1 AS days_back
    FROM panel_values
)
WHERE value IS NOT NULL
GROUP BY ALL
