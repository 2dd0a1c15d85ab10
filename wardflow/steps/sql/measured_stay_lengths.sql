-- uses: timed_stays
SELECT stay_id, intime AS icu_in, outtime AS icu_out, date_diff('second', intime, outtime) / 86400 AS days
FROM timed_stays
