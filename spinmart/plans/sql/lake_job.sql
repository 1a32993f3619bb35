WITH records AS {{lake_records}}
SELECT 'song_table' AS table_name, count(*) AS row_count, count(song_id) AS distinct_keys,
    count(*) - count(song_id) AS null_keys
FROM (SELECT DISTINCT song_id FROM records)
UNION ALL
SELECT 'artist_table', count(*), count(artist_id), count(*) - count(artist_id)
FROM (SELECT DISTINCT artist_id FROM records)
UNION ALL
SELECT 'users_table', count(*), count(DISTINCT userid), count(*) - count(userid)
FROM {{lake_users}}
UNION ALL
SELECT 'time_table', count(*), count(DISTINCT start_time), count(*) - count(start_time)
FROM {{lake_plays}}
UNION ALL
SELECT 'songplays_table', count(*), count(*), 0 FROM {{lake_log_job_without_ids}}
