SELECT e.sessionid AS session_id, epoch_ms(e.ts) AS error_at, e.status, p.played_at, p.song,
    p.artist
FROM listen_events AS e
JOIN {{plays}} AS p ON p.sessionid = e.sessionid AND e.ts - p.ts BETWEEN 0 AND 300000
WHERE e.page = 'Error'
