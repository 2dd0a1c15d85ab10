-- uses: first_filed_notes
WITH unflagged AS (SELECT * FROM first_filed_notes WHERE iserror IS NULL),
wanted AS (SELECT * FROM unflagged WHERE category IN ('Physician ', 'Nursing', 'Nursing/other')),
steps (step_no, step, rows_left) AS (
    SELECT 1, 'loaded', count(*) FROM legacy_notes
    UNION ALL SELECT 2, 'deduplicated', count(*) FROM first_filed_notes
    UNION ALL SELECT 3, 'unflagged', count(*) FROM unflagged
    UNION ALL SELECT 4, 'category', count(*) FROM wanted
    UNION ALL SELECT 5, 'has_admission', count(hadm_id) FROM wanted
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_removed FROM steps
