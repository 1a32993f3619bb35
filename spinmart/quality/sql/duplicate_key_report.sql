WITH fact AS {{hourly_songplays}},
held(table_name, key_value) AS (
    SELECT 'songplays', playid FROM fact
    UNION ALL SELECT 'time', start_time::VARCHAR FROM fact
    UNION ALL SELECT 'users', userid::VARCHAR FROM {{playing_users}}
    UNION ALL SELECT 'songs', songid FROM {{rounded_songs}}
)
SELECT table_name, key_value, count(*) AS row_count
FROM held
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
