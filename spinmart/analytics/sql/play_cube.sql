SELECT grouping(play_month, level, gender, location)::INT AS rolled_up, play_month, level, gender,
    location, count(*) AS plays, count(DISTINCT userid) AS listeners, sum(seconds) AS song_seconds
FROM (SELECT *, strftime(played_at, '%Y-%m') AS play_month FROM {{plays}})
GROUP BY CUBE (play_month, level, gender, location)
HAVING count(*) > 0
