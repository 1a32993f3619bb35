WITH moments AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM listen_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')
    GROUP BY userid, ts
), changes AS (
    SELECT * FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER history)::INT AS version_no, level, epoch_ms(ts) AS valid_from,
    epoch_ms(lead(ts) OVER history) AS valid_to, lead(ts) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY ts)
