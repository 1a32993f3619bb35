WITH credits AS (
    SELECT DISTINCT title AS song, artist_name AS artist, duration AS length, artist_id
    FROM song_records
    WHERE artist_id <> ''
)
SELECT location,
    (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC,
        artist_id))::INT AS artist_rank,
    artist_id, min(artist) AS artist_name, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM {{plays}} JOIN credits USING (song, artist, length)
WHERE location <> ''
GROUP BY location, artist_id
QUALIFY artist_rank <= 5
