-- uses: wide_chart_events, icu_stay_labels
-- wide_chart_events with the stays' labels; `place` is the order in which an admission's rows overrule each other.
SELECT *,
    record_time::DATE AS day,
    row_number() OVER (admission ORDER BY record_time::DATE, icu_in NULLS LAST, stay_id, record_time) AS place,
    dense_rank() OVER (admission ORDER BY record_time::DATE DESC) AS day_rank
FROM wide_chart_events JOIN icu_stay_labels USING (patient_id, admission_id, stay_id)
WINDOW admission AS (PARTITION BY patient_id, admission_id)
