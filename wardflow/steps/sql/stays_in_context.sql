-- uses: icu_stay_labels
SELECT patient_id, admission_id, stay_id, admission_time, icu_in, icu_out, discharge_time, age AS anchor_age
FROM icu_stay_labels
