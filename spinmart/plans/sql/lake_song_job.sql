WITH records AS {{lake_records}},
songs AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
), artists AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name, location, latitude,
        longitude) = 1
)
SELECT s.song_id, s.title, nullif(s.artist_id, '') AS artist_id, s.year, s.duration,
    a.name, a.location, a.latitude, a.longitude
FROM songs AS s LEFT JOIN artists AS a ON nullif(s.artist_id, '') = a.artist_id
