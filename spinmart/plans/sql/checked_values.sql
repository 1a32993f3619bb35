-- Each staging column's value in each non-blank record, with the fault that a typed load finds.
WITH targets AS (
    SELECT 'log' AS dataset, row_number() OVER (ORDER BY path_no) AS position, json_path, [
        'artist_name', 'auth', 'firstname', 'gender', 'iteminsession', 'lastname', 'length',
        'level', 'location', 'method', 'page', 'registration', 'sessionid', 'song', 'status', 'ts',
        'useragent', 'userid'][position] AS column_name
    FROM log_jsonpaths
    UNION ALL
    SELECT 'song', position, '$[''' || name || ''']', name
    FROM unnest([
        'song_id', 'num_songs', 'title', 'artist_name', 'artist_latitude', 'year', 'duration',
        'artist_id', 'artist_longitude', 'artist_location'
    ]) WITH ORDINALITY AS names(name, position)
), offered AS (
    SELECT dataset, file_path, line_no, raw_record, j, position, column_name,
        if(json_type(j, '/' || json_path[4:-3]) = 'ARRAY',
            regexp_extract(j, '"' || json_path[4:-3] || '"\s*:\s*(\[[^\]]*\])', 1),
            json_extract_string(j, '/' || json_path[4:-3])) AS v
    FROM {{parsed_records}} JOIN targets USING (dataset)
    WHERE in_prefix AND NOT is_blank
)
SELECT *, CASE
    WHEN j IS NULL THEN 'malformed'
    WHEN v IS NULL OR v = '' THEN NULL
    WHEN column_name IN ('iteminsession', 'status', 'num_songs', 'year') THEN
        if(regexp_full_match(v, '-?(0|[1-9]\d*)') AND try_cast(v AS INT) IS NOT NULL, NULL,
            'bad_number')
    WHEN column_name IN ('sessionid', 'ts', 'userid') THEN
        if(regexp_full_match(v, '-?(0|[1-9]\d*)') AND try_cast(v AS BIGINT) IS NOT NULL, NULL,
            'bad_number')
    WHEN column_name IN ('length', 'registration', 'duration', 'artist_latitude',
        'artist_longitude') THEN
        if(regexp_full_match(v, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            AND isfinite(try_cast(v AS DOUBLE)), NULL, 'bad_number')
    WHEN strlen(v) > 256 THEN 'too_long' END AS reason
FROM offered
