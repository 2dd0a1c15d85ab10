-- uses: clean_discharge_notes
SELECT * REPLACE (if(admission_id IS NULL OR row_number() OVER admission = 1, text, '') AS text)
FROM clean_discharge_notes
WINDOW admission AS (PARTITION BY patient_id, admission_id ORDER BY record_time NULLS LAST, text)
