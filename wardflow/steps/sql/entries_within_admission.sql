-- uses: icu_stay_labels
SELECT
    stay_id, admission_time, icu_in, discharge_time,
    (icu_in BETWEEN admission_time AND discharge_time) IS TRUE AS inside
FROM icu_stay_labels
