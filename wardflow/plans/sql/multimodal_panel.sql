-- uses: daily_panel, clean_discharge_notes
SELECT
    patient_id || '_' || admission_id AS record_id, patient_id, record_date, admission_id,
    daily_panel.* EXCLUDE (patient_id, admission_id, record_date),
    record_time AS note_time,
    if(row_number() OVER record = 1, text, '') AS text
FROM daily_panel JOIN clean_discharge_notes USING (patient_id, admission_id)
WINDOW record AS (PARTITION BY patient_id, admission_id ORDER BY record_date, record_time NULLS LAST, text)
