-- uses: entry_days, split_dates
SELECT * FROM entry_days LEFT JOIN split_dates USING (patient_id, admission_id)
