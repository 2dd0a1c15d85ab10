-- uses: daily_panel
SELECT
    patient_id, admission_id, record_date,
    list_sort(ARRAY(
        SELECT DISTINCT lower(trim(drug, ' ')) FROM prescriptions
        WHERE subject_id = patient_id AND hadm_id = admission_id AND trim(drug, ' ') != ''
            AND starttime <= stoptime AND record_date BETWEEN starttime::DATE AND stoptime::DATE
    )) AS drug_list,
    list_sort(ARRAY(
        SELECT DISTINCT icd_version || ':' || trim(icd_code, ' ') FROM procedure_codes
        WHERE subject_id = patient_id AND hadm_id = admission_id AND chartdate = record_date
            AND icd_version IS NOT NULL AND trim(icd_code, ' ') != ''
    )) AS procedure_list
FROM daily_panel
