WITH users AS (SELECT DISTINCT ON (user_id) * EXCLUDE (level) FROM past_users ORDER BY ALL),
    songs AS (
        SELECT DISTINCT ON (song_id) song_id, title, year AS release_year, duration
        FROM {{warehouse_songs}} ORDER BY ALL),
    artists(artist_id, artist_name, artist_location, artist_latitude, artist_longitude) AS (
        SELECT DISTINCT ON (artist_id) * FROM {{warehouse_artists}} ORDER BY ALL)
SELECT *
FROM past_songplays
LEFT JOIN users USING (user_id)
LEFT JOIN songs USING (song_id)
LEFT JOIN artists USING (artist_id)
LEFT JOIN {{warehouse_time}} USING (start_time)
