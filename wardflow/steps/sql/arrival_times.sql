-- uses: timed_admissions
SELECT hadm_id AS admission_id, raw.admittime, timed.admittime AS admission_time
FROM admissions raw JOIN timed_admissions timed USING (hadm_id)
