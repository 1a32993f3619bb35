SELECT DISTINCT j ->> 'userId' AS userid, j ->> 'firstName' AS firstname,
    j ->> 'lastName' AS lastname, j ->> 'gender' AS gender, j ->> 'level' AS level
FROM {{lake_plays}}
