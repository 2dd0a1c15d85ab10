-- uses: timed_stays
SELECT
    a.subject_id AS patient_id, a.stay_id, b.stay_id AS other_stay_id,
    date_diff('second', greatest(a.intime, b.intime), least(a.outtime, b.outtime)) AS overlap_seconds,
    a.hadm_id = b.hadm_id AS same_admission
FROM timed_stays a JOIN timed_stays b ON a.subject_id = b.subject_id AND a.stay_id < b.stay_id
WHERE a.intime < a.outtime AND b.intime < b.outtime AND a.intime < b.outtime AND b.intime < a.outtime
