WITH events AS {{stage_log_lines}}, songs AS {{stage_song_files}},
first_faults AS (
    SELECT dataset, min_by([reason, if(j IS NULL, NULL, column_name)], position) FILTER (
        reason = 'malformed' OR reason IS NOT NULL AND dataset = 'log'
        OR reason = 'bad_number' AND NOT regexp_full_match(v, '[ \t\n\v\f\r]*')) AS fault
    FROM {{checked_values}}
    GROUP BY dataset, file_path, line_no
), null_columns(table_name, column_name) AS (
    SELECT 'songplay', CASE WHEN start_time IS NULL THEN 'start_time'
        WHEN user_id IS NULL THEN 'user_id'
        WHEN song_id IS NULL THEN 'song_id' WHEN artist_id IS NULL THEN 'artist_id' END
    FROM {{title_matched_events}}
    UNION ALL
    SELECT 'users', NULL FROM events WHERE userid IS NOT NULL
    GROUP BY userid, firstname, lastname, gender, level
    UNION ALL
    SELECT 'song', if(song_id IS NULL, 'song_id', NULL) FROM songs
    GROUP BY song_id, title, artist_id, year, duration
    UNION ALL
    SELECT 'artist', CASE WHEN artist_id IS NULL THEN 'artist_id'
        WHEN artist_name IS NULL THEN 'name' END
    FROM songs
    GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL
    SELECT 'time', NULL FROM {{warehouse_job_without_ids}} GROUP BY start_time
)
SELECT table_name, if(column_name IS NULL, 'loaded', 'null_value') AS outcome, column_name,
    count(*) AS row_count
FROM null_columns
GROUP BY ALL
UNION ALL
SELECT if(dataset = 'log', 'staging_events', 'staging_songs'), coalesce(fault[1], 'loaded'),
    fault[2], count(*)
FROM first_faults
GROUP BY ALL
