-- Every chart row of a dictionary item, with its own converted value.
WITH parsed AS (
    SELECT *, try_cast(nullif(regexp_extract(
        value, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1
    ), '') AS DOUBLE) AS typed
    FROM chart_events JOIN chart_items USING (itemid)
), converted AS (
    SELECT *,
        CASE WHEN isfinite(typed) THEN typed END AS number,
        CASE
            WHEN variable IN ('gcs_eye', 'gcs_motor', 'gcs_verbal') THEN if(isfinite(valuenum), valuenum, NULL)
            WHEN variable = 'capillary_refill'
                THEN CASE WHEN value ILIKE '%abnormal%' THEN 1 WHEN value ILIKE '%normal%' THEN 0 END
            WHEN variable = 'temperature' AND label ILIKE '%f%' THEN (number - 32) * 5 / 9
            WHEN variable = 'weight' AND label ILIKE '%lbs%' THEN number * 0.453592::DOUBLE
            WHEN variable = 'height' AND label NOT ILIKE '%cm%' THEN number * 2.54::DOUBLE
            ELSE number
        END AS in_unit
    FROM parsed
)
SELECT
    row_id, subject_id AS patient_id, hadm_id AS admission_id, stay_id, charttime AS record_time, storetime,
    itemid, variable, value AS raw_value, valuenum, valueuom, number,
    if(variable IN ('temperature', 'weight', 'height'), round_even(in_unit * 100, 0) / 100, in_unit) AS reading,
    coalesce(list_contains([choice.text FOR choice IN choices], value), false) AS known_label,
    if(known_label, [choice.score FOR choice IN choices IF choice.text = value][1], number) AS label_score,
    hadm_id IS NOT NULL AND stay_id IS NOT NULL AND charttime IS NOT NULL AS placed,
    max(row_id) OVER (PARTITION BY subject_id, hadm_id, stay_id, charttime, variable) AS last_row_id
FROM converted
