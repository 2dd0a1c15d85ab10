-- uses: entry_days_with_split
SELECT
    patient_id, admission_id, if(record_date < split_date, split_date, record_date) AS record_date,
    row_count, days.record_date AS observed_date
FROM entry_days_with_split days
