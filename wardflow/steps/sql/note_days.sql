-- uses: multimodal_panel
SELECT patient_id, admission_id, record_date, note_time FROM multimodal_panel
