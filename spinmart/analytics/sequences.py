"""Session-based analytics: song transitions, PageRank, skip rates and artist co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import SECOND_MS
from spinmart.functions.predicates import all_not_null
from spinmart.models.events import (
    is_play,
    plays,
    build_song_graph,
    build_song_transitions,
)
from spinmart.operators.joins import lookup_join
from spinmart.operators.ordered import with_next_time
from spinmart.operators.pagerank import pagerank
from spinmart.operators.ranking import top_per_group
from spinmart.operators.similarity import nearest_by_jaccard
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize

_SONG = ["song", "artist"]
_NEXT_SONG = ["next_song", "next_artist"]


def find_top_next_songs(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent next songs for each song, with their transition probabilities."""
    transitions = build_song_transitions(events).filter(all_not_null(*_NEXT_SONG))
    pair_counts = transitions.groupBy(*_SONG, *_NEXT_SONG).agg(
        F.count("*").alias("transitions")
    )
    pair_counts = materialize(pair_counts, "transitions")
    totals = pair_counts.groupBy(*_SONG).agg(F.sum("transitions").alias("total"))
    top_pairs = top_per_group(
        pair_counts, _SONG, [F.desc("transitions"), *_NEXT_SONG], top_n, "next_rank"
    )
    probability = (F.col("transitions") / F.col("total")).alias("probability")
    return top_pairs.join(totals, _SONG).select(
        *_SONG, "next_rank", *_NEXT_SONG, "transitions", probability
    )


def compute_song_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each played song's PageRank and weighted in-degree in the song transition graph."""
    songs, transitions = build_song_graph(events)
    edges = transitions.filter(all_not_null("target"))
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("incoming")
    )
    scores = pagerank(songs.select("node"), edges, iterations)
    ranked = songs.join(scores, "node").join(in_degrees, "node", "left")
    return ranked.select(
        *_SONG, "score", F.coalesce("incoming", F.lit(0)).alias("incoming")
    )


def compute_skip_rates(events: DataFrame) -> DataFrame:
    """Compute each song's share of plays where the session's next event precedes the midpoint.

    Plays that end a session are excluded because their listening time is unknown.
    """
    length = F.col("length")
    is_valid_play = is_play() & all_not_null(*_SONG) & (length > 0)
    play_cols = [
        F.when(is_valid_play, F.col(name)).alias(name) for name in (*_SONG, "length")
    ]
    session_events = events.select("sessionid", "ts", *play_cols).filter(
        all_not_null("sessionid", "ts")
    )
    gap_ms = F.col("next_ts").cast("double") - F.col("ts")
    skips = F.count_if(gap_ms < length * (SECOND_MS / 2))
    return (
        with_next_time(session_events, ["sessionid"], "ts", "next_ts")
        .filter(all_not_null("song", "next_ts"))
        .distinct()
        .groupBy(*_SONG)
        .agg(
            F.count("*").alias("plays"),
            skips.alias("skips"),
            (skips / F.count("*")).alias("skip_rate"),
            F.sum(F.least(length, gap_ms / SECOND_MS)).alias("heard_seconds"),
        )
    )


def find_cooccurring_artists(
    events: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's nearest neighbors by Jaccard similarity of their session sets."""
    session_artists = plays(events, "sessionid", "artist").select("sessionid", "artist")
    return nearest_by_jaccard(session_artists, top_n, min_shared).toDF(
        "artist", "neighbor_rank", "other_artist", "shared_sessions", "similarity"
    )


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three songs most often played right after each song, for autoplay."""
    return find_top_next_songs(feeds.listen_events(spark, data_dir))


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over song-to-song transitions."""
    return compute_song_pagerank(feeds.listen_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each song is skipped."""
    return compute_skip_rates(feeds.listen_events(spark, data_dir))


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar artists for each artist by session co-occurrence."""
    return find_cooccurring_artists(feeds.listen_events(spark, data_dir))
