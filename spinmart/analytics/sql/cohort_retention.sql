WITH members AS (
    SELECT userid, date_trunc('week',
        epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_week
    FROM listen_events
    WHERE userid IS NOT NULL AND registration IS NOT NULL
    GROUP BY userid
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week)
SELECT cohort_week, ((play_date - cohort_week) // 7)::INT AS week_no,
    count(DISTINCT userid) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM {{plays}} JOIN members USING (userid) JOIN sizes USING (cohort_week)
WHERE play_date >= cohort_week
GROUP BY cohort_week, week_no, cohort_users
