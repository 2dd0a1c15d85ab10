-- uses: valued_chart_rows
SELECT
    patient_id, admission_id, stay_id, variable, record_time, reading AS value, row_id,
    count(*) OVER board AS entry_count
FROM valued_chart_rows
WHERE placed AND reading IS NOT NULL
WINDOW board AS (PARTITION BY patient_id, admission_id, stay_id, variable)
QUALIFY row_number() OVER (board ORDER BY record_time DESC, row_id DESC) = 1
