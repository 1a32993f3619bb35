SELECT DISTINCT * FROM {{calendar_parts input=past_songplays}}
