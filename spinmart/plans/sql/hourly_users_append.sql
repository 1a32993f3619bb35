SELECT * FROM {{playing_users}} WHERE userid IS NOT NULL
UNION ALL
SELECT * FROM past_users
