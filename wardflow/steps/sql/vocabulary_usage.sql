SELECT
    itemid, text, variable, score,
    (SELECT count(*) FROM chart_events WHERE itemid = listed.itemid AND value = text) AS row_count
FROM (SELECT itemid, variable, unnest(choices, recursive := true) FROM chart_items) listed
