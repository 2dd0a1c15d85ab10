-- uses: icu_stay_labels
SELECT
    stay_id, icu_out, lead(icu_in) OVER (PARTITION BY patient_id ORDER BY icu_in NULLS LAST, stay_id) AS next_icu_in,
    death_date, readmission
FROM icu_stay_labels
