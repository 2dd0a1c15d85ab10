SELECT row_id, value, CASE
    WHEN regexp_full_match(value, '[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t-\r]*')
        AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE)
END AS number
FROM chart_events
