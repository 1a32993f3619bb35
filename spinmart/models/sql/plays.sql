-- The events that start a song, with their time, date and positive length.
SELECT *, epoch_ms(ts) AS played_at, epoch_ms(ts)::DATE AS play_date,
    if(length > 0, length, 0) AS seconds
FROM listen_events
WHERE page = 'NextSong'
