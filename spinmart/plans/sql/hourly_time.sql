WITH fact AS (
    SELECT start_time FROM past_songplays UNION ALL SELECT start_time FROM {{hourly_songplays}}
)
SELECT * REPLACE (month::VARCHAR AS month, weekday::VARCHAR AS weekday)
FROM {{calendar_parts input=fact}}
