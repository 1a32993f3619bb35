"""The warehouse schema: title-only song matching, distinct rows, and identity keys.

Builders return columns in the order of the target table's schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.functions.clock import time_dimension_columns, timestamp_to_second
from spinmart.functions.predicates import all_not_null
from spinmart.functions.text import cleaned
from spinmart.models.matching import MatchRule, match_songs
from spinmart.models.staging import event_columns
from spinmart.storage.database import Table

# Table definitions. Downstream SQL depends on these names, including the misspelled `lattitude`.
STAGING_EVENTS = Table("staging_events", event_columns("artist_name", "double"))
STAGING_SONGS = Table(
    "staging_songs",
    {
        "song_id": "string",
        "num_songs": "int",
        "title": "string",
        "artist_name": "string",
        "artist_latitude": "double",
        "year": "int",
        "duration": "double",
        "artist_id": "string",
        "artist_longitude": "double",
        "artist_location": "string",
    },
)
SONGPLAY = Table(
    "songplay",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    required=("start_time", "user_id", "song_id", "artist_id"),
    key="songplay_id",
    identity=True,
    filed_by="start_time",
)
USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id",),
    key="user_id",
)
SONG = Table(
    "song",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "bigint",
        "duration": "double",
    },
    required=("song_id",),
    key="song_id",
)
ARTIST = Table(
    "artist",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "lattitude": "double",
        "longitude": "double",
    },
    required=("artist_id", "name"),
    key="artist_id",
)
TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    required=("start_time",),
    key="start_time",
)
TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAY, USERS, SONG, ARTIST, TIME)


def clean_records(records: DataFrame) -> DataFrame:
    """Clean the string columns of parsed catalog records the same way staging cleans song files."""
    string_columns = [name for name, dtype in records.dtypes if dtype == "string"]
    return records.withColumns({name: cleaned(F.col(name)) for name in string_columns})


def select_fact_columns(matched_events: DataFrame) -> DataFrame:
    """Select the fact table's columns, except its identity key, from events matched to songs."""
    return matched_events.select(
        timestamp_to_second("ts"),
        "userid",
        "level",
        "song_id",
        "artist_id",
        "sessionid",
        "location",
        "useragent",
    ).toDF(*SONGPLAY.supplied_columns)


def songplays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Events of any page, paired with every song of the same title, without repeats."""
    song_lookup = records.select("title", "song_id", "artist_id").distinct()
    return select_fact_columns(
        match_songs(events, song_lookup, MatchRule.TITLE, "inner")
    ).distinct()


def users(events: DataFrame) -> DataFrame:
    """Return each user's distinct name, gender and level combinations across all pages."""
    user_events = events.filter(all_not_null("userid"))
    return user_events.select(
        "userid", "firstname", "lastname", "gender", "level"
    ).distinct()


def songs(records: DataFrame) -> DataFrame:
    """Return all distinct versions of each song."""
    return records.select(
        "song_id", "title", "artist_id", "year", "duration"
    ).distinct()


def artists(records: DataFrame) -> DataFrame:
    """Return each artist's distinct name and location combinations."""
    return records.select(
        "artist_id",
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    ).distinct()


def times(fact: DataFrame) -> DataFrame:
    """Build the time dimension from distinct fact table start times, with Sunday as weekday 0."""
    start_times = fact.select("start_time").distinct()
    return start_times.select(
        "start_time", *time_dimension_columns(F.col("start_time"), sunday=0)
    )
