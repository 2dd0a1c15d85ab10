-- uses: feature_names, panel_values
WITH per_admission AS (
    SELECT feature, count(*) AS days, count(value) AS measured
    FROM panel_values
    GROUP BY feature, patient_id, admission_id
)
SELECT
    feature, coalesce(sum(days), 0)::BIGINT AS row_count, coalesce(sum(days - measured), 0)::BIGINT AS missing_rows,
    sum(days - measured) / sum(days) AS missing_share, count(days) AS admission_count,
    count(*) FILTER (measured = 0) AS never_measured, count(*) FILTER (measured = days) AS always_measured
FROM feature_names LEFT JOIN per_admission USING (feature)
WHERE feature != 'gcs_total'
GROUP BY feature
