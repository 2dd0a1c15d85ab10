SELECT subject_id AS patient_id, gender, if(gender = 'M', 1, 0) AS sex FROM patients
