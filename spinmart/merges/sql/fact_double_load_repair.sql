SELECT *, songplay_id > min(songplay_id) OVER copies AS removed,
    min(songplay_id) OVER copies AS kept_id
FROM past_songplays
WINDOW copies AS (
    PARTITION BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent)
