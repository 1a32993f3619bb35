SELECT page, count(*) AS row_count, count(song) AS rows_with_song,
    count(*) - count(userid) AS rows_without_user, coalesce(page = 'NextSong', false) AS is_play
FROM listen_events
GROUP BY page
