-- uses: cohort_labels, cohort_diagnosis_codes, cohort_procedures, cohort_drug_names
WITH procedures AS (
    SELECT record_id, icd_version || ':' || trim(icd_code, ' ') AS code, min(seq_num) AS place
    FROM cohort_procedures
    WHERE icd_version IS NOT NULL AND trim(icd_code, ' ') != ''
    GROUP BY ALL
)
SELECT
    record_id, patient_id, admission_id,
    ARRAY(SELECT code FROM cohort_diagnosis_codes d WHERE d.record_id = c.record_id ORDER BY place, code)
        AS diagnosis_list,
    ARRAY(SELECT code FROM procedures p WHERE p.record_id = c.record_id ORDER BY place, code)
        AS procedure_list,
    ARRAY(SELECT drug_name FROM cohort_drug_names n WHERE n.record_id = c.record_id ORDER BY place, drug_name)
        AS drug_list
FROM cohort_labels c
