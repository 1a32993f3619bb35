WITH expected AS (
    SELECT list(DISTINCT json_path[4:-3]) AS names
    FROM log_jsonpaths
    WHERE regexp_full_match(json_path, '\$\[''[^'']*''\]')
), objects AS (
    SELECT file_path, json_keys(j) AS found, (SELECT names FROM expected) AS names,
        count(*) OVER (PARTITION BY file_path) AS object_lines
    FROM {{parsed_records}}
    WHERE dataset = 'log' AND j IS NOT NULL
), drifts AS (
    SELECT file_path, unnest(list_filter(names,
        lambda k: NOT list_contains(found, k))) AS field_name,
        'missing' AS drift, object_lines
    FROM objects
    UNION ALL
    SELECT file_path, unnest(list_filter(found, lambda k: NOT list_contains(names, k))),
        'unexpected', object_lines
    FROM objects
)
SELECT file_path, field_name, drift, count(*) AS affected_lines, object_lines FROM drifts
GROUP BY ALL
