SELECT song_id, title, artist_id, year, duration
FROM song_records
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
