SELECT (n // 24)::INT AS weekday, (n % 24)::INT AS hour, count(ts) AS plays,
    count(*) FILTER (level = 'free') AS free_plays, count(*) FILTER (level = 'paid') AS paid_plays,
    count(DISTINCT userid) AS listeners
FROM range(168) AS week(n) LEFT JOIN {{plays}} ON n = dayofweek(played_at) * 24 + hour(played_at)
GROUP BY n
