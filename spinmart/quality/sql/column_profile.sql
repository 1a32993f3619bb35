WITH cells AS (
    SELECT 'listen_events' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM listen_events)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_records', * FROM (SELECT COLUMNS(*)::VARCHAR FROM song_records)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), kinds AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('listen_events', 'song_records')
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(v) AS null_count,
    count(DISTINCT if(NOT is_text AND v = '-0.0', '0.0', v)) AS distinct_count,
    if(is_text, count(*) FILTER (regexp_full_match(v, '[ \t\n\v\f\r]*')), NULL) AS blank_count,
    if(is_text, count(*) FILTER (strlen(v) > 256), NULL) AS too_long_count,
    if(is_text, max(strlen(v)), NULL) AS max_bytes
FROM kinds LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
