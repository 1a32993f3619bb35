SELECT sessionid, iteminsession, ts, userid, song, concat_ws(',',
    if(sessionid IS NULL OR ts IS NULL, 'playid', NULL),
    if(ts IS NULL, 'start_time', NULL),
    if(userid IS NULL, 'userid', NULL)) AS null_columns
FROM {{plays}}
WHERE sessionid IS NULL OR ts IS NULL OR userid IS NULL
