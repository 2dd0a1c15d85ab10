-- uses: valued_chart_rows
SELECT row_id, variable, label, raw_value, reading AS value
FROM valued_chart_rows JOIN chart_items USING (itemid, variable)
