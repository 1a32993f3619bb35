-- Every row of either side becomes a list of texts that starts with its key.
WITH facts AS MATERIALIZED (
    SELECT false AS in_lake, * REPLACE (start_time::VARCHAR AS start_time, user_id::VARCHAR AS user_id)
    FROM {{warehouse_job_without_ids}}
    UNION ALL
    SELECT true, * FROM {{lake_log_job_without_ids}}
), moments AS (
    SELECT DISTINCT in_lake, start_time FROM facts WHERE NOT in_lake
    UNION ALL
    SELECT true, start_time FROM {{lake_plays}}
), staged AS MATERIALIZED {{stage_song_files}}, records AS MATERIALIZED {{lake_records}},
listed(table_name, in_lake, cells) AS (
    SELECT 'songplay', in_lake,
        [session_id::VARCHAR, start_time, user_id, level, song_id, artist_id, location, user_agent]
    FROM facts
    UNION ALL
    SELECT 'time', in_lake, [start_time] FROM moments
    UNION ALL
    SELECT DISTINCT 'users', false, [userid::VARCHAR, firstname, lastname, gender, level]
    FROM {{stage_log_lines}} WHERE userid IS NOT NULL
    UNION ALL
    SELECT 'users', true, [userid, firstname, lastname, gender, level] FROM {{lake_users}}
    UNION ALL
    SELECT DISTINCT 'song', false, [song_id, title, artist_id, year::VARCHAR, duration::VARCHAR]
    FROM staged WHERE song_id IS NOT NULL
    UNION ALL
    SELECT 'song', true, [song_id, title, artist_id, year::VARCHAR, duration::VARCHAR] FROM records
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
    UNION ALL
    SELECT DISTINCT 'artist', false, [artist_id, artist_name, artist_location,
        artist_latitude::VARCHAR, artist_longitude::VARCHAR]
    FROM staged WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
    UNION ALL
    SELECT 'artist', true, [artist_id, name, location, latitude::VARCHAR, longitude::VARCHAR]
    FROM records
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY name, location, latitude, longitude) = 1
), copies AS (
    SELECT table_name, [nullif(cell, '') FOR cell IN cells] AS compared,
        count(*) FILTER (NOT in_lake) AS ours, count(*) FILTER (in_lake) AS theirs
    FROM listed GROUP BY 1, 2
)
SELECT table_name, compared[1] AS key_value, sum(ours)::BIGINT AS warehouse_rows,
    sum(theirs)::BIGINT AS lake_rows, sum(least(ours, theirs))::BIGINT AS common_rows
FROM copies
GROUP BY 1, 2
HAVING common_rows < greatest(warehouse_rows, lake_rows)
