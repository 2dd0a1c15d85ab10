-- uses: deduplicated_notes
SELECT *, list_position(['Physician ', 'Nursing', 'Nursing/other'], category) AS priority
FROM deduplicated_notes
WHERE iserror IS NULL AND priority > 0 AND admission_id IS NOT NULL AND record_date IS NOT NULL
ORDER BY patient_id, admission_id, record_date, priority, record_time NULLS LAST
