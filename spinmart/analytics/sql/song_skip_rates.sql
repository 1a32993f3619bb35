WITH timed AS (
    SELECT * FROM (SELECT DISTINCT sessionid, ts, song, artist, length FROM {{plays}}
        WHERE length > 0)
    WHERE COLUMNS(*) IS NOT NULL
), gaps AS (
    SELECT p.song, p.artist, p.length, e.ts - p.ts AS gap
    FROM timed AS p ASOF JOIN listen_events AS e ON p.sessionid = e.sessionid AND p.ts < e.ts
)
SELECT song, artist, count(*) AS plays, count(*) FILTER (gap < 500 * length) AS skips,
    skips / plays AS skip_rate, sum(least(length, gap / 1000)) AS heard_seconds
FROM gaps
GROUP BY song, artist
