-- uses: cohort_labels, identified_clean_notes
WITH orders AS MATERIALIZED (
    SELECT subject_id AS patient_id, hadm_id AS admission_id, array_to_string(regexp_extract_all(lower(regexp_replace(
        regexp_replace(drug, '_{3,}', '', 'g'), '[^\pL\pN_.,!?;\t-\r\x1c-\x1f\x85\pZ]', '', 'g'
    )), '[\pL\pN]+'), ' ') AS drug_name
    FROM prescriptions
    WHERE drug_name != ''
), spaced AS MATERIALIZED (
    SELECT record_id, note_id, ' ' || regexp_replace(text, '[^\pL\pN]+', ' ', 'g') || ' ' AS words
    FROM identified_clean_notes JOIN cohort_labels USING (patient_id, admission_id)
), prescribed AS (
    SELECT record_id, drug_name, count(*) AS n FROM orders JOIN cohort_labels USING (patient_id, admission_id)
    GROUP BY ALL
), mentioned AS (
    SELECT record_id, drug_name, count(DISTINCT note_id) AS n
    FROM spaced JOIN (SELECT DISTINCT drug_name FROM orders) ON contains(words, ' ' || drug_name || ' ')
    GROUP BY ALL
)
SELECT
    record_id, drug_name, coalesce(prescribed.n, 0) AS order_rows, coalesce(mentioned.n, 0) AS note_count,
    CASE WHEN note_count = 0 THEN 'prescribed_only' WHEN order_rows = 0 THEN 'mentioned_only' ELSE 'both' END AS status
FROM prescribed FULL JOIN mentioned USING (record_id, drug_name)
