-- uses: legacy_demographics, legacy_first_day_notes
SELECT patient_id || '_' || admission_id AS record_id, *
FROM legacy_demographics JOIN legacy_first_day_notes USING (patient_id, admission_id)
