"""The lake schema: exact song matching, deduplicated songs and artists, and string timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions.clock import (
    time_dimension_columns,
    date_of,
    datetime_text,
    floored_timestamp,
)
from spinmart.models.matching import MatchRule, match_songs
from spinmart.operators.ranking import deduplicate_by_key

# The fields that the lake reads from the JSON records, with their declared types.
LOG_FIELDS = {
    "artist": "string",
    "firstName": "string",
    "gender": "string",
    "lastName": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "page": "string",
    "sessionId": "bigint",
    "song": "string",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "string",
}
SONG_FIELDS = {
    "song_id": "string",
    "title": "string",
    "year": "bigint",
    "duration": "double",
    "artist_id": "string",
    "artist_name": "string",
    "artist_location": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
}
USER_KEYS = ("userId", "firstName", "lastName", "gender", "level")

# Table names and their key columns.
SONG_TABLE = "song_table"
ARTIST_TABLE = "artist_table"
USERS_TABLE = "users_table"
TIME_TABLE = "time_table"
SONGPLAYS_TABLE = "songplays_table"
KEYS = {
    SONG_TABLE: "song_id",
    ARTIST_TABLE: "artist_id",
    USERS_TABLE: "userId",
    TIME_TABLE: "start_time",
    SONGPLAYS_TABLE: "songplay_id",
}


def songs(records: DataFrame) -> DataFrame:
    """Build the song dimension, keeping the first row per `song_id` in ascending sort order."""
    song_records = records.select("song_id", "title", "artist_id", "year", "duration")
    return deduplicate_by_key(song_records, "song_id")


def artists(records: DataFrame) -> DataFrame:
    """Build the artist dimension, keeping the first row per `artist_id` by name and location."""
    attributes = ("name", "location", "latitude", "longitude")
    artist_records = records.select(
        "artist_id", *(F.col(f"artist_{c}").alias(c) for c in attributes)
    )
    return deduplicate_by_key(artist_records, "artist_id")


def users(plays: DataFrame) -> DataFrame:
    """Return the distinct user attribute combinations in `plays`, using the log's column names."""
    return plays.select(*USER_KEYS).distinct()


def times(plays: DataFrame) -> DataFrame:
    """Build the time dimension with one row per play and Sunday as weekday 1."""
    timestamps = plays.select(floored_timestamp("ts").alias("moment"))
    timestamp = F.col("moment")
    return timestamps.select(
        timestamp.cast("string").alias("start_time"),
        *time_dimension_columns(timestamp, sunday=1),
    )


def songplays(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Left join plays to all exactly matching catalog records and add `year` and `month`."""
    return match_songs(plays, records, MatchRule.EXACT, "left").select(
        datetime_text("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year(date_of("ts")).alias("year"),
        F.month(date_of("ts")).alias("month"),
    )
