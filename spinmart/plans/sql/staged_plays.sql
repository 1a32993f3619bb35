-- The scheduled fact's rows as built from the raw files, with the event columns they came from.
WITH lines AS (SELECT *, artist_name AS artist FROM {{accepted_log_lines}}),
    files AS (SELECT * FROM {{typed_song_files}} WHERE is_sound)
SELECT * FROM {{keyed_plays events=lines songs=files}}
WHERE playid IS NOT NULL AND userid IS NOT NULL
