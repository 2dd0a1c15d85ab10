SELECT * FROM prescriptions ORDER BY subject_id, starttime NULLS LAST
