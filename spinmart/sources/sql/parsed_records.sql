-- Every raw record, with its text as `j` if it is one JSON object with unique keys.
SELECT *, regexp_full_match(raw_record, '[ \t\n\v\f\r]*') AS is_blank,
    CASE WHEN try(json_type(raw_record)) = 'OBJECT'
        AND len(try(json_keys(raw_record))) = len(list_distinct(try(json_keys(raw_record))))
        THEN raw_record END AS j,
    starts_with(file_path, dataset || '_data') AS in_prefix,
    regexp_full_match(file_path, CASE dataset
        WHEN 'log' THEN 'log_data/[^/]*/[^/]*/[^/]*\.json'
        ELSE 'song_data/[^/]*/[^/]*/[^/]*/[^/]*\.json' END) AS in_glob
FROM (
    SELECT 'log' AS dataset, file_path, line_no, raw_line AS raw_record FROM log_lines
    UNION ALL
    SELECT 'song', file_path, 1, raw_text FROM song_files
)
