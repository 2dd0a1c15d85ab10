-- The first-filed legacy note of each moment.
SELECT * FROM legacy_notes
QUALIFY row_id = min(row_id) OVER (PARTITION BY subject_id, hadm_id, chartdate, charttime)
