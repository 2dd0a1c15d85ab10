-- uses: labelled_chart
SELECT patient_id, admission_id, day AS record_date, count(*) AS row_count
FROM labelled_chart
GROUP BY ALL
