SELECT strftime(played_at, '%Y-%m-%d %H:%M:%S') AS start_time, userid AS user_id, level, song_id,
    artist_id, sessionid AS session_id, location, useragent AS user_agent,
    year(played_at)::INT AS year, month(played_at)::INT AS month
FROM {{plays}}
LEFT JOIN song_records ON song = title AND artist = artist_name AND length = duration
