-- uses: notes_in_reading_order
SELECT * EXCLUDE (priority) FROM notes_in_reading_order
QUALIFY record_date = min(record_date) OVER (PARTITION BY patient_id, admission_id)
