WITH dated AS (
    SELECT level, coalesce((
        SELECT min(year) // 10 * 10 FROM song_records
        WHERE year > 0 AND title = song AND artist_name = artist AND duration = length),
            -1) AS decade
    FROM {{plays}}
    WHERE level IN ('free', 'paid')
)
SELECT level, decade, count(*) AS plays, plays / sum(count(*))
    OVER (PARTITION BY level) AS play_share
FROM dated
GROUP BY level, decade
