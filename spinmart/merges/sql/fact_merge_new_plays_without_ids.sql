WITH stored AS (SELECT * EXCLUDE (songplay_id) FROM past_songplays)
SELECT * FROM stored
UNION ALL (
    SELECT epoch_ms(ts // 1000 * 1000), userid, level, song_id, artist_id, sessionid, location,
        useragent
    FROM {{plays}} JOIN song_records ON song = title AND artist = artist_name AND length = duration
    WHERE ts IS NOT NULL AND userid IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
    EXCEPT
    SELECT * FROM stored
)
