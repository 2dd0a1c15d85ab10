-- uses: entry_days
SELECT *, (row_number() OVER (PARTITION BY patient_id, admission_id ORDER BY record_date DESC))::INT AS day_rank
FROM entry_days
