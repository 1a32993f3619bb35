SELECT * FROM {{title_matched_events events=stage_log_lines songs=stage_song_files}}
WHERE COLUMNS(['start_time', 'user_id', 'song_id', 'artist_id']) IS NOT NULL
