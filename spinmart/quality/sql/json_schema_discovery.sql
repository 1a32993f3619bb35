WITH members AS (
    SELECT dataset, key AS field_name, nullif(type, 'NULL') AS kind
    FROM (SELECT * FROM {{parsed_records}} WHERE in_glob AND j IS NOT NULL), json_each(j)
)
SELECT dataset, field_name, CASE
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string' END AS inferred_type,
    count(*) AS present_records, count(*) - count(kind) AS null_records
FROM members
GROUP BY dataset, field_name
