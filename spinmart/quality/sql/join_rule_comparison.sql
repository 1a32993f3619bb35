WITH per_play AS (
    SELECT coalesce(play_date::VARCHAR, 'unknown') AS play_date,
        (SELECT count(*) FROM song_records AS r WHERE r.title = song) AS title,
        (SELECT count(*) FROM song_records AS r
            WHERE r.title = song AND artist_name = artist AND duration = length) AS exact,
        (SELECT count(*) FROM song_records AS r
            WHERE r.title = song AND artist_name = artist
                AND round(duration) = round(length)) AS rounded
    FROM {{plays}}
)
SELECT match_rule, play_date, count(*) AS plays, count(*) FILTER (n = 0) AS unmatched,
    count(*) FILTER (n = 1) AS matched_once, count(*) FILTER (n > 1) AS matched_many,
    sum(n)::BIGINT AS pairs
FROM per_play UNPIVOT (n FOR match_rule IN (title, exact, rounded))
GROUP BY match_rule, play_date
