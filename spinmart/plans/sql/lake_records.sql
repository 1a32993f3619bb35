-- The song files as the lake reads them: what is not a plain JSON number is null.
SELECT j ->> 'song_id' AS song_id, j ->> 'title' AS title, j ->> 'artist_id' AS artist_id,
    j ->> 'artist_name' AS name, j ->> 'artist_location' AS location,
    if(json_type(j, 'year') LIKE '%INT', try_cast(j ->> 'year' AS BIGINT), NULL) AS year,
    try_cast((j -> 'duration')::VARCHAR AS DOUBLE) AS duration,
    try_cast((j -> 'artist_latitude')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((j -> 'artist_longitude')::VARCHAR AS DOUBLE) AS longitude
FROM {{parsed_records}}
WHERE dataset = 'song' AND in_glob AND j IS NOT NULL
