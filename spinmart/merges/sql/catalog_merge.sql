WITH stored AS (
    SELECT song_id, struct_pack(title, artist_id, year, duration) AS before
    FROM song_records
    WHERE NOT regexp_full_match(song_id, '[ \t\n\v\f\r]*')
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY arrived_at DESC, title, artist_id, year, duration) = 1
), delivered AS (
    SELECT song_id, struct_pack(title, artist_id, year := year::BIGINT, duration) AS after
    FROM {{cleaned_songs input=typed_song_files}}
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path DESC) = 1
)
SELECT song_id, unnest(coalesce(after, before)),
    CASE WHEN before IS NULL THEN 'inserted'
        WHEN coalesce(after, before) IS DISTINCT FROM before THEN 'updated'
        ELSE 'unchanged' END AS action
FROM stored FULL JOIN delivered USING (song_id)
