SELECT file_path, array_to_string(split(file_path, '/')[2:4], '/') AS folder,
    split(file_path, '/')[5][:-6] AS track_id, strlen(raw_record) AS size_bytes,
    raw_record AS raw_text
FROM {{parsed_records}}
WHERE dataset = 'song' AND in_glob
