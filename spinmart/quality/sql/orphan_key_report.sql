WITH orphans(column_name, key_value, start_time) AS (
    SELECT 'user_id', user_id::VARCHAR, start_time FROM past_songplays
    ANTI JOIN past_users USING (user_id)
    UNION ALL
    SELECT 'song_id', song_id, start_time FROM past_songplays ANTI JOIN song_records USING (song_id)
    UNION ALL
    SELECT 'artist_id', artist_id, start_time FROM past_songplays
    ANTI JOIN song_records USING (artist_id)
)
SELECT column_name, key_value, count(*) AS fact_rows, min(start_time) AS first_seen,
    max(start_time) AS last_seen
FROM orphans
GROUP BY column_name, key_value
