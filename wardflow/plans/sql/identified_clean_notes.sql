-- Every discharge note, cleaned, with its id.
WITH stripped AS (
    SELECT note_id, subject_id AS patient_id, charttime AS record_time, hadm_id AS admission_id, regexp_replace(
        regexp_replace(coalesce(text, ''), '_{3,}', '', 'g'), '[^\pL\pN_.,!?;\t-\r\x1c-\x1f\x85\pZ]', '', 'g'
    ) AS text
    FROM discharge_notes
), lowered AS (
    -- DuckDB lowers letter by letter, so the two context rules of Unicode are applied by hand.
    SELECT * REPLACE (lower(regexp_replace(
        replace(text, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ(\.*([^\p{Lu}\p{Ll}.]|$))', '\1ς\2', 'g'
    )) AS text)
    FROM stripped
)
SELECT * REPLACE (replace(
    trim(regexp_replace(text, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' '),
    'name unit no admission date discharge date date of birth ', ''
) AS text)
FROM lowered
