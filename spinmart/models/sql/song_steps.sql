-- Each distinct play, with the song that follows in its session.
SELECT song, artist, lead(song) OVER session AS next_song, lead(artist) OVER session AS next_artist
FROM (SELECT DISTINCT sessionid, ts, song, artist FROM {{plays}})
WHERE COLUMNS(*) IS NOT NULL
WINDOW session AS (PARTITION BY sessionid ORDER BY ts, song, artist)
