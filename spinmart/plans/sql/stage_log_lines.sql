SELECT * EXCLUDE (file_path) FROM {{accepted_log_lines}}
