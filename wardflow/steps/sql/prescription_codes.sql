SELECT pharmacy_id::VARCHAR AS pharmacy_id, gsn, ndc FROM prescriptions
