-- uses: bedside_notes
WITH steps (step_no, step, rows_left) AS (
    SELECT 1, 'loaded', count(*) FROM legacy_notes
    UNION ALL SELECT 2, 'unflagged', count(*) FROM legacy_notes WHERE iserror IS NULL
    UNION ALL SELECT 3, 'category', count(*) FROM bedside_notes WHERE iserror IS NULL
    UNION ALL SELECT 4, 'has_admission', count(admission_id) FROM bedside_notes WHERE iserror IS NULL
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_removed FROM steps
