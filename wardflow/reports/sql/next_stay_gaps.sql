-- uses: icu_stay_labels
WITH linked AS (
    SELECT *, lead({'id': stay_id, 'admission': admission_id, 'entry': icu_in}) OVER by_entry AS later
    FROM icu_stay_labels
    WINDOW by_entry AS (PARTITION BY patient_id ORDER BY icu_in NULLS LAST, stay_id)
)
SELECT
    patient_id, stay_id,
    CASE WHEN later.entry IS NOT NULL THEN later.id END AS next_stay_id,
    date_diff('second', icu_out, later.entry) / 86400 AS days_to_next,
    date_diff('second', icu_out, death_date) / 86400 AS days_to_death,
    CASE
        WHEN readmission = 0 THEN 'none'
        WHEN next_stay_id IS NULL THEN 'death'
        WHEN later.admission = admission_id THEN 'same_admission'
        ELSE 'new_admission'
    END AS reason
FROM linked
