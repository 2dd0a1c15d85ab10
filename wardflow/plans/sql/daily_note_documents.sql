-- uses: first_filed_notes
WITH blocks AS (
    SELECT
        subject_id AS patient_id, hadm_id AS admission_id, chartdate AS record_date,
        list_position(['Physician ', 'Nursing', 'Nursing/other'], category) AS priority,
        count(*) AS notes,
        'Notes of type `' || trim(category) || '`:' || chr(10)
            || string_agg(coalesce(text, ''), chr(10) ORDER BY charttime NULLS LAST) AS block
    FROM first_filed_notes
    WHERE iserror IS NULL AND hadm_id IS NOT NULL AND chartdate IS NOT NULL
        AND category IN ('Physician ', 'Nursing', 'Nursing/other')
    GROUP BY subject_id, hadm_id, chartdate, category
)
SELECT
    patient_id, admission_id, record_date,
    (row_number() OVER (PARTITION BY patient_id, admission_id ORDER BY record_date))::INT AS day_no,
    sum(notes)::BIGINT AS note_count,
    string_agg(block, chr(10) ORDER BY priority) AS text
FROM blocks
GROUP BY patient_id, admission_id, record_date
