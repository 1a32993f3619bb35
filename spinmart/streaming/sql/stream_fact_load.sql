SELECT * FROM {{hourly_songplays}}
