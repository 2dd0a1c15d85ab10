-- uses: icu_stay_labels
WITH presence AS (
    SELECT *, unnest(generate_series(icu_in::DATE, icu_out::DATE, INTERVAL 1 DAY))::DATE AS census_date
    FROM icu_stay_labels JOIN icu_stays USING (stay_id)
    WHERE icu_in <= icu_out
)
SELECT
    coalesce(first_careunit, 'unknown') AS care_unit, census_date, count(*) AS stay_count,
    count(*) FILTER (icu_in::DATE = census_date) AS arrivals,
    count(*) FILTER (icu_out::DATE = census_date) AS exits,
    count(*) FILTER (icu_out::DATE = census_date AND in_unit_outcome = 1) AS deaths
FROM presence
GROUP BY care_unit, census_date
