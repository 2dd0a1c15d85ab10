-- uses: normalized_readings, icu_stay_labels
WITH charted AS (
    SELECT
        patient_id, admission_id, count(*) AS reading_count,
        min(record_time) AS first_reading_time, max(record_time) AS last_reading_time
    FROM normalized_readings JOIN icu_stay_labels USING (patient_id, admission_id, stay_id)
    GROUP BY ALL
), noted AS (
    SELECT
        subject_id AS patient_id, hadm_id AS admission_id,
        count(DISTINCT note_id) AS note_count, min(charttime) AS first_note_time
    FROM discharge_notes
    GROUP BY ALL
)
SELECT patient_id || '_' || admission_id AS record_id, * FROM charted JOIN noted USING (patient_id, admission_id)
