-- uses: icu_stay_labels
WITH closing AS (
    SELECT greatest(max(icu_in), max(death_date)) AS closed FROM icu_stay_labels
), followed AS (
    SELECT
        coalesce(first_careunit, 'unknown') AS care_unit, death_date IS NOT NULL AS died,
        (coalesce(death_date, (SELECT closed FROM closing))::DATE - icu_in::DATE)::INT AS day_no
    FROM icu_stay_labels JOIN icu_stays USING (stay_id)
    WHERE icu_in IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY icu_in, stay_id) = 1
), days AS (
    SELECT
        care_unit, day_no, (sum(count(*)) OVER (PARTITION BY care_unit ORDER BY day_no DESC))::BIGINT AS at_risk,
        count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored
    FROM followed
    WHERE day_no >= 0
    GROUP BY care_unit, day_no
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY care_unit ORDER BY day_no) AS survival
FROM days
