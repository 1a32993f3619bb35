-- The input's songs with blank text as null and long text cut to 256 bytes.
SELECT * EXCLUDE (song_id, title, artist_id, artist_name, artist_location),
    list_transform([COLUMNS('^(song_id|title|artist_id|artist_name|artist_location)$')], lambda t:
        CASE WHEN regexp_full_match(t, '[ \t\n\v\f\r]*') THEN NULL
            WHEN strlen(t) <= 256 THEN t
            ELSE left(t, list_max(list_filter(range(257), lambda n: strlen(left(t, n)) <= 256))) END
    )[1] AS '\1'
FROM {{input}}
