SELECT start_time, j ->> 'userId' AS user_id, j ->> 'level' AS level, song_id, artist_id,
    session_id, j ->> 'location' AS location, j ->> 'userAgent' AS user_agent
FROM {{lake_plays}}
LEFT JOIN {{lake_records}} ON (j ->> 'song') = title AND (j ->> 'artist') = name
    AND length = duration
