SELECT dataset, file_path, NULL AS column_name, 'malformed' AS reason, NULL AS raw_value, raw_record
FROM {{parsed_records}}
WHERE in_prefix AND NOT is_blank AND j IS NULL
UNION ALL
SELECT dataset, file_path, column_name, reason, v, raw_record
FROM {{checked_values}}
WHERE if(dataset = 'log', reason <> 'malformed',
    reason = 'bad_number' AND NOT regexp_full_match(v, '[ \t\n\v\f\r]*'))
