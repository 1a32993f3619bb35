SELECT file_path, 'loaded' AS outcome, ts, userid, sessionid, page, NULL AS raw_line
FROM {{accepted_log_lines}}
UNION ALL
SELECT file_path, 'rejected', NULL, NULL, NULL, NULL, raw_record
FROM {{checked_records}}
WHERE dataset = 'log' AND NOT is_sound
