-- The catalog as the warehouse cleans it.
SELECT * FROM {{cleaned_songs input=song_records}}
