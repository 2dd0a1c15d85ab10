-- uses: icu_stay_labels, normalized_readings
SELECT
    stay_id, count(value) AS reading_count,
    count(value) FILTER (icu_in <= icu_out AND record_time < icu_in) AS before_count,
    count(value) FILTER (record_time BETWEEN icu_in AND icu_out) AS inside_count,
    count(value) FILTER (icu_in <= icu_out AND record_time > icu_out) AS after_count,
    count(value) FILTER (icu_in IS NULL OR icu_out IS NULL OR icu_out < icu_in) AS undecided_count
FROM icu_stay_labels LEFT JOIN normalized_readings USING (patient_id, admission_id, stay_id)
GROUP BY stay_id
