SELECT row_id, itemid, variable, label FROM chart_events JOIN chart_items USING (itemid)
