-- The feature columns of the daily panel.
SELECT unnest([
    'capillary_refill', 'diastolic_bp', 'fio2', 'gcs_eye', 'gcs_motor', 'gcs_total',
    'gcs_verbal', 'glucose', 'heart_rate', 'height', 'mean_bp', 'oxygen_saturation',
    'respiratory_rate', 'systolic_bp', 'temperature', 'weight', 'ph'
]) AS feature
