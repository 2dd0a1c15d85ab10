-- uses: wide_chart_events, icu_stay_labels
SELECT
    patient_id, admission_id, stay_id, wide_chart_events.* EXCLUDE (patient_id, admission_id, stay_id),
    icu_in, outcome, los_hours, readmission, age, sex
FROM wide_chart_events JOIN icu_stay_labels USING (patient_id, admission_id, stay_id)
