WITH stored AS (
    SELECT user_id, struct_pack(first_name, last_name, gender, level) AS before
    FROM past_users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_name, last_name, gender,
        level) = 1
), latest AS (
    SELECT userid AS user_id,
        struct_pack(first_name := firstname, last_name := lastname, gender, level) AS after
    FROM listen_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid ORDER BY ts DESC, iteminsession DESC, firstname, lastname, gender,
            level) = 1
)
SELECT user_id, unnest(coalesce(after, before)),
    CASE WHEN before IS NULL THEN 'inserted'
        WHEN coalesce(after, before) IS DISTINCT FROM before THEN 'updated'
        ELSE 'unchanged' END AS action
FROM stored FULL JOIN latest USING (user_id)
