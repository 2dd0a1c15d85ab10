-- uses: daily_panel
WITH known AS (SELECT * FROM admissions SEMI JOIN patients USING (subject_id)),
treated AS (SELECT * FROM known SEMI JOIN icu_stays USING (subject_id, hadm_id)),
charted AS (SELECT * FROM treated SEMI JOIN daily_panel ON subject_id = patient_id AND hadm_id = admission_id),
noted AS (SELECT * FROM charted SEMI JOIN discharge_notes USING (subject_id, hadm_id)),
steps (step_no, step, admission_count, patient_count) AS (
    SELECT 1, 'admitted', count(*), count(DISTINCT subject_id) FROM admissions
    UNION ALL SELECT 2, 'known_patient', count(*), count(DISTINCT subject_id) FROM known
    UNION ALL SELECT 3, 'icu_stay', count(*), count(DISTINCT subject_id) FROM treated
    UNION ALL SELECT 4, 'charted', count(*), count(DISTINCT subject_id) FROM charted
    UNION ALL SELECT 5, 'noted', count(*), count(DISTINCT subject_id) FROM noted
)
SELECT *, coalesce(lag(admission_count) OVER (ORDER BY step_no) - admission_count, 0) AS admissions_lost
FROM steps
