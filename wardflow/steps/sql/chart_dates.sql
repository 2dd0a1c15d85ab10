SELECT row_id, charttime, charttime::DATE AS record_date FROM chart_events
