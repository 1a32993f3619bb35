WITH delivered AS (
    SELECT file_path, count(*) AS total_lines, count(*) FILTER (is_blank) AS skipped_lines
    FROM {{parsed_records}}
    WHERE dataset = 'log' AND in_prefix
    GROUP BY file_path
)
SELECT file_path, total_lines, skipped_lines,
    total_lines - skipped_lines - count(a.file_path) AS rejected_lines,
    count(a.file_path) AS loaded_lines, count(*) FILTER (page = 'NextSong') AS plays,
    min(ts) AS min_ts, max(ts) AS max_ts
FROM delivered LEFT JOIN {{accepted_log_lines}} AS a USING (file_path)
GROUP BY file_path, total_lines, skipped_lines
