-- uses: icu_stay_labels
WITH spans AS (
    SELECT
        stay_id, lower(trim(drug, ' ')) AS drug_name,
        greatest(starttime, icu_in) AS since, least(stoptime, icu_out) AS until
    FROM prescriptions JOIN icu_stay_labels ON subject_id = patient_id AND hadm_id = admission_id
    WHERE trim(drug, ' ') != '' AND starttime < stoptime AND icu_in < icu_out AND since < until
), changes AS (
    SELECT stay_id, drug_name, unnest([since, until]) AS time, unnest([1, -1]) AS step FROM spans
), swept AS (
    SELECT *, sum(step) OVER in_time AS open_orders, lead(time) OVER in_time AS next_time
    FROM changes
    WINDOW in_time AS (PARTITION BY stay_id, drug_name ORDER BY time)
)
SELECT
    stay_id, drug_name, count(*) FILTER (step = 1) AS order_rows, min(time) AS first_start, max(time) AS last_stop,
    sum(date_diff('microsecond', time, next_time)) FILTER (open_orders > 0) / 3.6e9 AS exposure_hours
FROM swept
GROUP BY stay_id, drug_name
