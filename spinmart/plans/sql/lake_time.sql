WITH moments AS (SELECT played_at AS start_time FROM {{plays}})
SELECT * REPLACE (strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time, weekday + 1 AS weekday)
FROM {{calendar_parts input=moments}}
