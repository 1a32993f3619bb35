SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
    artist_longitude AS longitude
FROM song_records
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name, location, latitude, longitude) = 1
