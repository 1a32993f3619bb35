-- Each non-blank record with its values by column, and whether a load takes it as it is or cleaned.
SELECT dataset, file_path, raw_record, map(list(column_name), list(v)) AS m,
    count(reason) = 0 AS is_sound,
    count(*) FILTER (
        reason = 'malformed' OR reason = 'bad_number' AND NOT regexp_full_match(v, '[ \t\n\v\f\r]*')
    ) = 0 AS is_sound_when_cleaned
FROM {{checked_values}}
GROUP BY dataset, file_path, line_no, raw_record
