WITH started AS (
    SELECT userid AS u, min(ts) AS t1 FROM {{plays}}
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level = 'free'
    GROUP BY userid
), viewed AS (
    SELECT *, (SELECT min(ts) FROM listen_events
        WHERE userid = u AND ts > t1 AND page = 'Upgrade') AS t2
    FROM started
), submitted AS (
    SELECT *, (
        SELECT min(ts) FROM listen_events
        WHERE userid = u AND ts > t2 AND page = 'Submit Upgrade') AS t3
    FROM viewed
), paid AS (
    SELECT *, (SELECT min(ts) FROM {{plays}} WHERE userid = u AND ts > t3 AND level = 'paid') AS t4
    FROM submitted
)
SELECT date_trunc('week', epoch_ms(t1))::DATE AS start_week, count(*) AS free_listeners,
    count(t2) AS viewed_upgrade, count(t3) AS submitted_upgrade, count(t4) AS played_paid,
    avg((t3 - t1) / 3600000) AS mean_hours_to_upgrade
FROM paid
GROUP BY start_week
