SELECT playid, start_time, userid, level, songid, artistid, sessionid, location, user_agent
FROM {{keyed_plays events=listen_events songs=song_records}}
WHERE playid IS NOT NULL AND userid IS NOT NULL
