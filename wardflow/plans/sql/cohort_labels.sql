-- uses: multimodal_panel
-- One row per admission of the merged table, with the labels of its latest day.
SELECT record_id, patient_id, admission_id, outcome, los_hours, readmission, age, sex
FROM multimodal_panel
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY record_date DESC) = 1
