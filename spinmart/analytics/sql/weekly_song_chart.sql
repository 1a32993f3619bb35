WITH ranked AS (
    SELECT date_trunc('week', play_date)::DATE AS week_start, song, artist, count(*) AS plays,
        count(DISTINCT userid) AS listeners,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song, artist) AS place
    FROM {{plays}}
    WHERE ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
    GROUP BY week_start, song, artist
)
SELECT c.week_start, c.place::INT AS chart_rank, c.song, c.artist, c.plays, c.listeners,
    p.place AS previous_rank
FROM ranked AS c
LEFT JOIN ranked AS p ON p.week_start = c.week_start - 7 AND p.song = c.song AND p.artist = c.artist
WHERE c.place <= 10
