-- uses: legacy_labelled_notes
SELECT record_id, admission_time, record_date FROM legacy_labelled_notes
