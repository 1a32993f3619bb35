-- The rows offered to the scheduled artist dimension.
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
    round(artist_latitude)::DECIMAL(18, 0) AS lattitude,
    round(artist_longitude)::DECIMAL(18, 0) AS longitude
FROM song_records
