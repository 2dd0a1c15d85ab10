-- uses: valued_chart_rows
SELECT
    row_id, itemid, variable, raw_value,
    CASE WHEN NOT placed THEN 'missing_key' WHEN row_id < last_row_id THEN 'superseded' ELSE 'invalid_value' END
        AS reason,
    CASE WHEN reason = 'superseded' THEN last_row_id END AS winner_row_id
FROM valued_chart_rows
WHERE NOT placed OR row_id < last_row_id OR reading IS NULL
