WITH delays AS (
    SELECT epoch_ms(ts)::DATE AS event_date, epoch_us(arrived_at) // 1000 - ts AS delay
    FROM listen_events
    WHERE ts IS NOT NULL
)
SELECT event_date, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 3600000) AS late_hour_rows,
    count(*) FILTER (delay > 86400000) AS late_day_rows, max(delay) AS max_delay_ms,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms
FROM delays
GROUP BY event_date
