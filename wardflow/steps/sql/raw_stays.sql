SELECT stay_id, subject_id, hadm_id, first_careunit, last_careunit, intime, outtime, los FROM icu_stays
