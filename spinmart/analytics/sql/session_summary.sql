SELECT sessionid AS session_id, min(userid) AS user_id, epoch_ms(min(ts)) AS started_at,
    epoch_ms(max(ts)) AS ended_at, count(*) AS row_count,
        count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
    list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[1] AS entry_page,
    list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[-1] AS exit_page
FROM listen_events
WHERE sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY sessionid
