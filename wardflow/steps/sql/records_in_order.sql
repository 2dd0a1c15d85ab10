-- uses: admission_records
SELECT * FROM admission_records ORDER BY record_id
