SELECT * FROM {{rounded_songs}} WHERE songid IS NOT NULL
