SELECT song_id, num_songs, title, artist_name, artist_latitude, year, duration, artist_id,
    artist_longitude, artist_location
FROM {{cleaned_songs input=typed_song_files}}
