-- The typed log lines, with their files.
SELECT file_path, m['artist_name'] AS artist_name, m['auth'] AS auth, m['firstname'] AS firstname,
    m['gender'] AS gender, try_cast(m['iteminsession'] AS INT) AS iteminsession,
    m['lastname'] AS lastname, try_cast(m['length'] AS DOUBLE) AS length, m['level'] AS level,
    m['location'] AS location, m['method'] AS method, m['page'] AS page,
    try_cast(m['registration'] AS DOUBLE) AS registration,
    try_cast(m['sessionid'] AS BIGINT) AS sessionid, m['song'] AS song,
    try_cast(m['status'] AS INT) AS status, try_cast(m['ts'] AS BIGINT) AS ts,
    m['useragent'] AS useragent, try_cast(m['userid'] AS BIGINT) AS userid
FROM {{checked_records}}
WHERE dataset = 'log' AND is_sound
