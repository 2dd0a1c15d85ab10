-- uses: identified_clean_notes
SELECT patient_id, record_time, admission_id, text FROM identified_clean_notes
