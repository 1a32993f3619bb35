WITH missed AS (
    SELECT song, artist, length, count(*) AS plays,
        trim(regexp_replace(lower(song), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS heard,
        trim(regexp_replace(lower(artist), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS name
    FROM {{plays}} ANTI JOIN song_records ON song = title AND artist = artist_name
        AND length = duration
    WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
    GROUP BY song, artist, length
), entries AS (
    SELECT song_id, duration,
        trim(regexp_replace(lower(title), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS listed,
        trim(regexp_replace(lower(artist_name), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS name
    FROM song_records
    WHERE song_id IS NOT NULL
), compared AS (
    -- DuckDB counts edits in bytes, so each pair's code points are first mapped to single bytes.
    SELECT *, array_to_string(list_distinct(split(heard || listed, '')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda n: chr(n::INT)), '') AS bytes,
        levenshtein(translate(heard, alphabet, bytes), translate(listed, alphabet, bytes)) AS edits
    FROM missed JOIN entries USING (name)
    WHERE abs(duration - length) <= 2
), best AS (
    SELECT song, artist, length, song_id, edits::INT AS edits
    FROM compared
    WHERE edits <= 2
    QUALIFY row_number() OVER (
        PARTITION BY song, artist, length ORDER BY edits, abs(duration - length), song_id) = 1
)
SELECT song, artist, length, plays, song_id, edits FROM missed
LEFT JOIN best USING (song, artist, length)
