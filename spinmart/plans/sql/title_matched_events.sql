-- The rows offered to the warehouse fact, before they get their keys.
SELECT DISTINCT epoch_ms(ts // 1000 * 1000) AS start_time, userid AS user_id, level, song_id,
    artist_id, sessionid AS session_id, location, useragent AS user_agent
FROM {{events}} JOIN {{songs}} ON song = title
