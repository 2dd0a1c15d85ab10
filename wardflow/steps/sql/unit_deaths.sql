-- uses: icu_stay_labels
SELECT stay_id, icu_in, icu_out, death_date, death_time, in_unit_outcome FROM icu_stay_labels
