-- After each attempt, the tables hold the months of the runs so far. The retry adds none.
WITH attempts(attempt, run_date, months, catalog_copies) AS (
    VALUES (1, DATE '2018-11-12', 1, 1), (2, DATE '2018-12-12', 2, 2),
        (3, DATE '2019-01-12', 3, 1), (4, DATE '2018-12-12', 3, 1)
), months(month_no, prefix) AS (
    VALUES (1, 'log_data/2018/11/'), (2, 'log_data/2018/12/'), (3, 'log_data/2019/01/')
), fact AS MATERIALIZED (
    SELECT month_no, playid FROM {{staged_plays}} JOIN months ON starts_with(file_path, prefix)
), users AS MATERIALIZED (
    SELECT DISTINCT month_no, userid, firstname, lastname, gender, level
    FROM {{accepted_log_lines}} JOIN months ON starts_with(file_path, prefix)
    WHERE page = 'NextSong' AND userid IS NOT NULL
), song_records AS MATERIALIZED (
    SELECT * FROM {{typed_song_files}} WHERE is_sound
), measured(attempt, table_name, row_count, actual_text, actual_number, expected) AS (
    SELECT attempt, 'users', count(month_no), max(level), NULL::DOUBLE, NULL
    FROM attempts LEFT JOIN users ON month_no <= months GROUP BY attempt
    UNION ALL
    SELECT attempt, 'songs', n * catalog_copies, NULL, n / nullif(n * catalog_copies, 0), 1
    FROM attempts, (SELECT count(*) AS n FROM {{hourly_songs_replace}})
    UNION ALL
    SELECT attempt, 'artists', n * catalog_copies, NULL, 0, 0
    FROM attempts, (SELECT count(*) AS n FROM {{hourly_artists}})
    UNION ALL
    SELECT attempt, unnest(['time', 'songplays']), count(playid), NULL, 0, 0
    FROM attempts LEFT JOIN fact ON month_no <= months GROUP BY attempt
)
SELECT attempt, run_date, table_name, row_count, actual_text, actual_number,
    coalesce(actual_text = 'paid', actual_number = expected, false) AS passed
FROM attempts JOIN measured USING (attempt)
