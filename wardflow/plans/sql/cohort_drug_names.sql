-- uses: cohort_prescriptions
-- Each cohort admission's distinct drugs.
SELECT record_id, lower(trim(drug, ' ')) AS drug_name, min(starttime) AS place
FROM cohort_prescriptions
WHERE trim(drug, ' ') != ''
GROUP BY ALL
