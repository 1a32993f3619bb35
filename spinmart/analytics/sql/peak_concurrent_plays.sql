WITH spans AS (
    SELECT floor(ts / 1000) AS start, start + ceil(length) AS stop, play_date
    FROM {{plays}}
    WHERE ts IS NOT NULL AND length > 0
), running AS (
    SELECT s.play_date, s.start, starts, count(*) AS plays
    FROM (SELECT play_date, start, count(*) AS starts FROM spans GROUP BY ALL) AS s
    JOIN spans AS p ON p.start <= s.start AND s.start < p.stop
    GROUP BY ALL
)
SELECT play_date, max(plays) AS peak_plays,
    epoch_ms(first(start ORDER BY plays DESC, start)::BIGINT * 1000) AS peak_at,
    sum(starts)::BIGINT AS plays_started
FROM running
GROUP BY play_date
