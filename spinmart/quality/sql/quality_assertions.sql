WITH checks(position, table_name, check_index, expected, actual) AS (VALUES
    (1, 'past_users', 0, 0, (SELECT count(*) - count(user_id) FROM past_users)),
    (2, 'past_users', 1, 0, (SELECT count(*) - count(DISTINCT user_id) FROM past_users)),
    (3, 'song_records', 0, 0, (SELECT count(*) - count(song_id) FROM song_records)),
    (4, 'song_records', 1, 0, (SELECT count(*) - count(artist_id) FROM song_records)),
    (5, 'past_songplays', 0, 0, (SELECT count(*) - count(songplay_id) FROM past_songplays)),
    (6, 'past_songplays', 1, 0, (SELECT count(*) - count(start_time) FROM past_songplays)),
    (7, 'past_songplays', 2, 1, (SELECT least(count(*), 1) FROM past_songplays))
)
SELECT table_name, check_index, expected::BIGINT AS expected, actual, expected = actual AS passed,
    position IS NOT DISTINCT FROM min(position) FILTER (expected <> actual) OVER () AS first_failure
FROM checks
