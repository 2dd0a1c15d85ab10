-- uses: ranked_entry_days
SELECT patient_id, admission_id, record_date AS split_date FROM ranked_entry_days WHERE day_rank = 8
