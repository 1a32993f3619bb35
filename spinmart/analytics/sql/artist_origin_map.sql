WITH positions AS (
    SELECT * FROM song_records
    WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY arrived_at DESC, artist_latitude, artist_longitude) = 1
)
SELECT (floor(artist_latitude / 10) * 10)::INT AS cell_latitude,
    (floor(artist_longitude / 10) * 10)::INT AS cell_longitude, count(*) AS plays,
    count(DISTINCT artist_id) AS artists, count(DISTINCT user_id) AS listeners
FROM past_songplays JOIN positions USING (artist_id)
GROUP BY ALL
