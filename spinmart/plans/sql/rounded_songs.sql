-- The rows offered to the scheduled song dimension.
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year,
    round(duration)::DECIMAL(18, 0) AS duration
FROM song_records
