WITH played AS (SELECT * FROM {{plays}} WHERE userid IS NOT NULL AND ts IS NOT NULL),
runs AS (
    SELECT userid, play_date - (row_number()
        OVER (PARTITION BY userid ORDER BY play_date))::INT AS run
    FROM played
    GROUP BY userid, play_date
), streaks AS (
    SELECT DISTINCT userid, max(count(*)) OVER (PARTITION BY userid) AS longest FROM runs
    GROUP BY userid, run
), favourites AS (
    SELECT userid, artist AS top_artist, count(*) AS top_plays
    FROM played
    WHERE artist IS NOT NULL
    GROUP BY userid, artist
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, artist) = 1
)
SELECT userid AS user_id, count(*) AS plays, sum(seconds) AS song_seconds,
    count(DISTINCT play_date)::INT AS active_days, longest::INT AS longest_streak, top_artist,
    coalesce(top_plays, 0) AS top_artist_plays
FROM played JOIN streaks USING (userid) LEFT JOIN favourites USING (userid)
GROUP BY ALL
