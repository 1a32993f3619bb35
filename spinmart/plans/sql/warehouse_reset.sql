SELECT *, 0::BIGINT AS rows_after
FROM (VALUES
    ('staging_events', 18, NULL),
    ('staging_songs', 10, NULL),
    ('songplay', 9, (SELECT count(*) FROM past_songplays)),
    ('users', 5, (SELECT count(*) FROM past_users)),
    ('song', 5, NULL),
    ('artist', 5, NULL),
    ('time', 7, NULL)
) AS sizes(table_name, column_count, rows_before)
