-- The song files whose numbers fit, with their text as delivered.
SELECT file_path, is_sound, m['song_id'] AS song_id, try_cast(m['num_songs'] AS INT) AS num_songs,
    m['title'] AS title, m['artist_name'] AS artist_name,
    try_cast(m['artist_latitude'] AS DOUBLE) AS artist_latitude, try_cast(m['year'] AS INT) AS year,
    try_cast(m['duration'] AS DOUBLE) AS duration, m['artist_id'] AS artist_id,
    try_cast(m['artist_longitude'] AS DOUBLE) AS artist_longitude,
    m['artist_location'] AS artist_location
FROM {{checked_records}}
WHERE dataset = 'song' AND is_sound_when_cleaned
