SELECT play_date, artist, count(*) AS plays, sum(seconds) AS song_seconds,
    count(DISTINCT date_trunc('month', arrived_at))::INT AS deliveries,
    max(arrived_at) AS last_arrived_at
FROM {{plays}}
WHERE ts IS NOT NULL AND artist IS NOT NULL
GROUP BY play_date, artist
