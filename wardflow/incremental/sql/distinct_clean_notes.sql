-- uses: identified_clean_notes
SELECT DISTINCT note_id, patient_id, admission_id, record_time, text FROM identified_clean_notes
