WITH numbers AS (
    SELECT sessionid AS session_id, iteminsession AS item, count(*) AS copies,
        row_number() OVER (PARTITION BY sessionid ORDER BY iteminsession) - 1 AS expected
    FROM listen_events
    WHERE sessionid IS NOT NULL AND iteminsession >= 0
    GROUP BY sessionid, iteminsession
)
SELECT session_id, max(item) AS last_item, max(item) - max(expected) AS missing_items,
    min(expected) FILTER (item <> expected) AS first_missing, sum(copies - 1)::BIGINT AS extra_rows
FROM numbers
GROUP BY session_id
HAVING missing_items > 0 OR extra_rows > 0
