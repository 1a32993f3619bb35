WITH days AS (
    SELECT DISTINCT userid, play_date, min(play_date) OVER (PARTITION BY userid) AS first_date
    FROM {{plays}}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT activity_date, count(DISTINCT userid) FILTER (play_date = activity_date) AS daily_users,
    count(DISTINCT userid) FILTER (play_date >= activity_date - 6) AS weekly_users,
    count(DISTINCT userid) AS monthly_users,
    count(DISTINCT userid) FILTER (first_date = activity_date) AS new_users
FROM (SELECT DISTINCT play_date AS activity_date FROM days)
JOIN days ON play_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
