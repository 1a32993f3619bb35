WITH dated AS (
    SELECT DISTINCT file_path, try_cast(file_path[18:27] AS DATE) AS run_date
    FROM log_lines
    WHERE starts_with(file_path, strftime(run_date, 'log_data/%Y/%m/%Y-%m-%d'))
), marks AS (
    SELECT file_path, if(is_sound, 'staged', 'rejected') AS mark FROM {{checked_records}}
    UNION ALL
    SELECT file_path, if(songid IS NOT NULL, 'matched', 'unmatched') FROM {{staged_plays}}
)
SELECT run_date, count(*) FILTER (mark = 'staged') AS staged_rows,
    count(*) FILTER (mark = 'rejected') AS rejected_lines,
    count(*) FILTER (mark IN ('matched', 'unmatched')) AS fact_rows,
    count(*) FILTER (mark = 'matched') AS matched_rows
FROM dated LEFT JOIN marks USING (file_path)
GROUP BY run_date
