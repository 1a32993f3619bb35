WITH earliest AS (
    SELECT * FROM song_records
    QUALIFY row_number() OVER (
        PARTITION BY title, artist_name, round(duration) ORDER BY arrived_at, song_id,
            artist_id) = 1
)
SELECT sessionid AS session_id, userid AS user_id, ts, song_id, artist_id,
    p.arrived_at AS loaded_at, r.arrived_at AS repaired_at
FROM {{plays}} AS p
JOIN earliest AS r ON song = title AND artist = artist_name AND round(length) = round(duration)
WHERE r.arrived_at > p.arrived_at
