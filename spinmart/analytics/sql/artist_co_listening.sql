WITH heard AS (
    SELECT sessionid, artist, count(*) OVER (PARTITION BY artist) AS reach
    FROM {{plays}}
    WHERE sessionid IS NOT NULL AND artist IS NOT NULL
    GROUP BY sessionid, artist
), pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared_sessions,
        count(*) / (a.reach + b.reach - count(*)) AS similarity
    FROM heard AS a JOIN heard AS b ON a.sessionid = b.sessionid AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.reach, b.reach
    HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER (
        PARTITION BY artist ORDER BY similarity DESC, other_artist))::INT AS neighbor_rank,
    other_artist, shared_sessions, similarity
FROM pairs
QUALIFY neighbor_rank <= 10
