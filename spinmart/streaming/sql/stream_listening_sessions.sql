WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS gap
    FROM {{plays}}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS stretch
    FROM gaps
)
SELECT userid AS user_id, min(played_at) AS started_at, max(played_at) AS last_play_at,
    count(*) AS plays, sum(seconds) AS song_seconds
FROM numbered
GROUP BY userid, stretch
