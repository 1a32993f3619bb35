SELECT artist_name AS artist, * EXCLUDE (file_path, artist_name) REPLACE (
    round(length)::DECIMAL(18, 0) AS length, round(registration)::DECIMAL(18, 0) AS registration)
FROM {{accepted_log_lines}}
WHERE starts_with(file_path, 'log_data/2019/01/')
