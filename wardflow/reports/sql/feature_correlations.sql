-- uses: feature_names, panel_values
WITH measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM panel_values a JOIN panel_values b USING (patient_id, admission_id, record_date)
    WHERE a.feature < b.feature AND a.value IS NOT NULL AND b.value IS NOT NULL
), names AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM feature_names a JOIN feature_names b ON a.feature < b.feature
)
SELECT
    feature_a, feature_b, count(x) AS row_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM names LEFT JOIN measured USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
