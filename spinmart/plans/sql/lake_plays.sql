-- The plays in the log files as the lake reads them, each with its JSON text as `j`.
SELECT j, try_cast((j -> 'length')::VARCHAR AS DOUBLE) AS length,
    if(json_type(j, 'sessionId') LIKE '%INT', try_cast(j ->> 'sessionId' AS BIGINT),
        NULL) AS session_id,
    if(json_type(j, 'ts') LIKE '%INT', try_cast(j ->> 'ts' AS BIGINT), NULL) AS ts,
    strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS start_time
FROM {{parsed_records}}
WHERE dataset = 'log' AND in_glob AND (j ->> 'page') = 'NextSong'
