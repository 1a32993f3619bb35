SELECT date_trunc('hour', played_at) AS hour_start, coalesce(level, 'unknown') AS level,
    count(*) AS plays, sum(seconds) AS song_seconds
FROM {{plays}}
WHERE ts IS NOT NULL
GROUP BY ALL
