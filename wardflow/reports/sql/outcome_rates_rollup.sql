-- uses: icu_stay_labels
SELECT
    (3 - bit_count(grouping(care_unit, sex, age_decade)))::INT AS depth, care_unit, sex, age_decade,
    count(*) AS stay_count, count(DISTINCT patient_id) AS patient_count,
    avg(outcome) AS mortality_rate, avg(in_unit_outcome) AS unit_mortality_rate,
    avg(readmission) AS readmission_rate, avg(los_hours) AS mean_los_hours
FROM (
    SELECT *, first_careunit AS care_unit, (floor(age / 10) * 10)::INT AS age_decade
    FROM icu_stay_labels JOIN icu_stays USING (stay_id)
)
GROUP BY ROLLUP (care_unit, sex, age_decade)
HAVING count(*) > 0
