-- uses: icu_stay_labels
SELECT stay_id, in_unit_outcome, in_hospital_outcome, outcome FROM icu_stay_labels
