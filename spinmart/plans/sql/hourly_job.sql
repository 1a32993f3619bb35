SELECT playid, start_time, userid, level, songid, artistid, sessionid, location, user_agent
FROM {{staged_plays}}
