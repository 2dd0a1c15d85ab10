-- uses: icu_stay_labels
SELECT stay_id, admission_time, discharge_time, death_date, death_time, in_hospital_outcome FROM icu_stay_labels
