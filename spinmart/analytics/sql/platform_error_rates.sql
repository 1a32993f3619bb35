SELECT epoch_ms(ts)::DATE AS event_date,
    coalesce(nullif(regexp_extract(useragent, '^[^(]*\(([^;)]*)[;)]', 1), ''),
        'unknown') AS platform,
    count(*) AS requests, count(*) FILTER (page = 'NextSong') AS plays,
    count(*) FILTER (status >= 400) AS errors, errors / requests AS error_rate,
    count(DISTINCT userid) FILTER (status >= 400) AS affected_users
FROM listen_events
WHERE ts IS NOT NULL
GROUP BY event_date, platform
