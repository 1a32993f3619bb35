SELECT song, artist, (row_number() OVER (
        PARTITION BY song, artist ORDER BY count(*) DESC, next_song,
            next_artist))::INT AS next_rank,
    next_song, next_artist, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY song, artist) AS probability
FROM {{song_steps}}
WHERE next_song IS NOT NULL
GROUP BY song, artist, next_song, next_artist
QUALIFY next_rank <= 3
