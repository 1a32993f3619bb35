SELECT userid AS user_id,
    first(level ORDER BY ts DESC, level DESC) FILTER (level IN ('free', 'paid')) AS level,
    epoch_ms(min(ts)) AS first_seen, epoch_ms(max(ts)) AS last_seen,
    count(*) FILTER (page = 'NextSong') AS plays,
        count(*) FILTER (page = 'Submit Upgrade') AS upgrades
FROM listen_events
WHERE userid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid
