SELECT (row_number() OVER (ORDER BY ts, sessionid, userid, song))::INT AS row_no,
    strftime(played_at, '%Y-%m-%d %H:%M:%S') AS start_time, play_date::VARCHAR AS start_date,
    sessionid AS session_id, userid AS user_id, song
FROM {{plays}}
WHERE ts IS NOT NULL
QUALIFY row_no <= 5
