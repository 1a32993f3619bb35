SELECT * FROM {{rounded_artists}} WHERE artistid IS NOT NULL
