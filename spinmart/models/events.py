"""Shared constants, predicates and transformations for the activity log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.functions.predicates import all_not_null
from spinmart.operators.joins import lookup_join
from spinmart.operators.ordered import (
    distinct_in_time_blocks,
    with_next,
    with_time_block,
)
from spinmart.storage.scratch import materialize

# Page names and subscription levels used by the jobs. Values must match exactly.
PLAY_PAGE = "NextSong"
ERROR_PAGE = "Error"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
FREE, PAID = "free", "paid"


def is_page(page: str) -> Column:
    """Return a predicate matching events on the given page."""
    return F.col("page") == page


def is_play() -> Column:
    """Return a predicate matching song play events."""
    return is_page(PLAY_PAGE)


def has_known_level() -> Column:
    """Return a predicate matching events whose level is free or paid."""
    return F.col("level").isin(FREE, PAID)


def plays(events: DataFrame, *required: str) -> DataFrame:
    """Return the play events with no nulls in the `required` columns."""
    return events.filter(is_play() & all_not_null(*required))


def song_seconds() -> Column:
    """Return an aggregate that sums the positive song lengths, or 0 if there are none."""
    return F.sum(F.greatest("length", F.lit(0.0))).alias("song_seconds")


def latest_level() -> Column:
    """Return an aggregate for the latest known level by `ts`. Ties resolve to paid."""
    free_ts, paid_ts = (
        F.max(F.when(F.col("level") == level, F.col("ts"))) for level in (FREE, PAID)
    )
    latest_ts = F.greatest(free_ts, paid_ts)
    return (
        F.when(paid_ts == latest_ts, PAID)
        .when(free_ts == latest_ts, FREE)
        .alias("level")
    )


def build_song_transitions(events: DataFrame) -> DataFrame:
    """Return each distinct play with the next song in its session, or null for the last play."""
    columns = ["sessionid", "ts", "song", "artist"]
    play_events = plays(events, *columns).select(*columns)
    distinct_plays = distinct_in_time_blocks(
        play_events, ["sessionid"], "ts", columns[2:]
    )
    transitions = with_next(
        distinct_plays, columns[:1], columns[1:], F.struct("song", "artist"), "next"
    )
    return transitions.select(
        "song",
        "artist",
        F.col("next.song").alias("next_song"),
        F.col("next.artist").alias("next_artist"),
    )


def build_song_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return materialized `(song, artist, node)` nodes and `(source, target, weight)` edges.

    The edges aggregate the same transitions as `build_song_transitions`. `target` is null for the
    last play in a session. Node IDs are assigned in name order, so they break ties as the names
    would and plays can be sorted without the string columns.
    """
    song_key = ["song", "artist"]
    event_key = ["sessionid", "ts"]
    play_events = plays(events, *event_key, *song_key).select(*event_key, *song_key)
    sorted_songs = play_events.select(*song_key).distinct().orderBy(*song_key)
    nodes = materialize(
        sorted_songs.withColumn("node", F.monotonically_increasing_id()), "songs"
    )

    bucketed_plays = with_time_block(play_events, ["sessionid"], "ts", song_key)
    distinct_plays = (
        lookup_join(bucketed_plays, nodes, song_key).drop(*song_key).distinct()
    )
    transitions = with_next(
        distinct_plays, ["sessionid"], ["ts", "node"], F.col("node"), "target"
    )
    edges = (
        transitions.groupBy("node", "target").count().toDF("source", "target", "weight")
    )
    return nodes, materialize(edges, "transitions")
