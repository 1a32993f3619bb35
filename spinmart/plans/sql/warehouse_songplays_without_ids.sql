SELECT * EXCLUDE (songplay_id) FROM past_songplays
UNION ALL
SELECT * FROM {{title_matched_events events=listen_events songs=cleaned_records}}
WHERE COLUMNS(['start_time', 'user_id', 'song_id', 'artist_id']) IS NOT NULL
