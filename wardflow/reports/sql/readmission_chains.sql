-- uses: icu_stay_labels
WITH marked AS (
    SELECT *,
        row_number() OVER by_entry AS place,
        coalesce(date_diff('second', lag(icu_out) OVER by_entry, icu_in) BETWEEN 1 AND 720 * 3600, false) AS linked
    FROM icu_stay_labels
    WINDOW by_entry AS (PARTITION BY patient_id ORDER BY icu_in NULLS LAST, stay_id)
), numbered AS (
    SELECT *, sum((NOT linked)::INT) OVER (PARTITION BY patient_id ORDER BY place) AS chain FROM marked
)
SELECT
    patient_id, first(stay_id ORDER BY place) AS first_stay_id, last(stay_id ORDER BY place) AS last_stay_id,
    first(icu_in ORDER BY place) AS start_time, last(icu_out ORDER BY place) AS end_time,
    count(*) AS stay_count, count(DISTINCT admission_id) AS admission_count,
    sum(los_hours) AS los_hours, max(outcome) AS outcome
FROM numbered
GROUP BY patient_id, chain
