WITH notes AS (
    SELECT *,
        coalesce(iserror IS NULL AND hadm_id IS NOT NULL AND chartdate IS NOT NULL
            AND category IN ('Physician ', 'Nursing', 'Nursing/other'), false) AS usable,
        min(row_id) OVER (PARTITION BY subject_id, hadm_id, chartdate, charttime) AS kept_row_id
    FROM legacy_notes
)
SELECT
    lost.row_id, lost.subject_id AS patient_id, lost.hadm_id AS admission_id, lost.chartdate AS record_date,
    lost.kept_row_id, lost.text IS NOT DISTINCT FROM kept.text AS same_text, NOT kept.usable AS moment_lost
FROM notes lost JOIN notes kept ON kept.row_id = lost.kept_row_id
WHERE lost.usable AND lost.row_id != kept.row_id
