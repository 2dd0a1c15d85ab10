-- uses: timed_legacy_admissions, timed_legacy_patients
SELECT
    row_id, dob AS birth_date, admittime AS admission_time,
    if(year(admittime) - year(dob) NOT BETWEEN 1 AND 89, 90, year(admittime) - year(dob))::INT AS age
FROM timed_legacy_admissions JOIN (SELECT DISTINCT subject_id, dob FROM timed_legacy_patients) USING (subject_id)
