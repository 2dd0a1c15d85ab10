-- uses: normalized_readings
WITH known AS (
    SELECT patient_id, admission_id, variable, record_time, arg_max(value, stay_id) AS value
    FROM normalized_readings
    GROUP BY patient_id, admission_id, variable, record_time
)
SELECT
    subject_id AS patient_id, hadm_id AS admission_id, pharmacy_id, drug, starttime,
    pulse.value AS heart_rate, pulse.record_time AS heart_rate_time,
    pressure.value AS mean_bp, pressure.record_time AS mean_bp_time
FROM prescriptions
ASOF LEFT JOIN (SELECT * FROM known WHERE variable = 'heart_rate') pulse
    ON subject_id = pulse.patient_id AND hadm_id = pulse.admission_id AND starttime >= pulse.record_time
ASOF LEFT JOIN (SELECT * FROM known WHERE variable = 'mean_bp') pressure
    ON subject_id = pressure.patient_id AND hadm_id = pressure.admission_id AND starttime >= pressure.record_time
