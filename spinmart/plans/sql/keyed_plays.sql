-- Every play with its key, once per song that matches on rounded duration or once without any.
SELECT md5(sessionid::VARCHAR || epoch_ms(ts // 1000 * 1000)::VARCHAR) AS playid,
    epoch_ms(ts // 1000 * 1000) AS start_time, e.*, song_id AS songid, artist_id AS artistid,
    useragent AS user_agent
FROM {{events}} AS e
LEFT JOIN {{songs}} AS s ON song = title AND artist = s.artist_name
    AND round(length) = round(duration)
WHERE page = 'NextSong'
