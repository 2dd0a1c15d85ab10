-- uses: daily_panel
-- The daily panel with a row per feature, nulls included.
SELECT patient_id, admission_id, record_date, outcome, feature, value::DOUBLE AS value
FROM daily_panel
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    COLUMNS(* EXCLUDE (patient_id, admission_id, record_date, outcome, los_hours, readmission, age, sex))
))
