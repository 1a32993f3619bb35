WITH windowed AS (
    SELECT epoch_ms((floor(ts / 21600000)::BIGINT - unnest(range(4))) * 21600000) AS window_start,
        song, artist
    FROM {{plays}}
    WHERE ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT window_start, (row_number() OVER (
        PARTITION BY window_start ORDER BY count(*) DESC, song, artist))::INT AS trend_rank,
    song, artist, count(*) AS plays
FROM windowed
GROUP BY window_start, song, artist
QUALIFY trend_rank <= 5
