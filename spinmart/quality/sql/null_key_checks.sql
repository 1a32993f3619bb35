WITH fact AS {{keyed_plays events=listen_events songs=song_records}},
counts(table_name, key_column, row_count, filled) AS (
    SELECT 'users', 'userid', count(*), count(userid) FROM {{playing_users}}
    UNION ALL SELECT 'songs', 'songid', count(*), count(songid) FROM {{rounded_songs}}
    UNION ALL SELECT 'artists', 'artistid', count(*), count(artistid) FROM {{rounded_artists}}
    UNION ALL SELECT 'songplays', 'playid', count(*), count(playid) FROM fact
    UNION ALL SELECT 'time', 'start_time', count(*), count(start_time) FROM fact
)
SELECT table_name, key_column, row_count, row_count - filled AS null_keys, null_keys = 0 AS passed
FROM counts
