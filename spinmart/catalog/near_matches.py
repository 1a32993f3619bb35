"""Fuzzy matching for plays that have no exact match in the song catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.predicates import all_not_null
from spinmart.functions.text import folded
from spinmart.models.events import plays
from spinmart.models.matching import EVENT_FIELDS, RECORD_FIELDS
from spinmart.operators.edit_distance import find_candidate_pairs
from spinmart.operators.ranking import first_per_group
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize


def find_closest_catalog_matches(
    events: DataFrame,
    records: DataFrame,
    max_edits: int = 2,
    tolerance_seconds: float = 2.0,
) -> DataFrame:
    """Find the best catalog match for each unmatched (song, artist, length).

    Candidates are ranked by normalized title edit distance, then duration difference, then song id.
    Blocking on normalized artist and duration band, plus a title segment for large blocks, limits
    comparisons for artists with many records without losing recall.
    """
    match_cols = list(EVENT_FIELDS)
    play_keys = plays(events, *match_cols).select(
        *match_cols, F.lit(True).alias("is_play")
    )
    counts = (
        play_keys.union(records.select(*RECORD_FIELDS, F.lit(False)))
        .groupBy(*match_cols)
        .agg(F.count("*").alias("plays"), F.every("is_play").alias("is_missed"))
    )
    unmatched = counts.filter("is_missed").withColumn(
        "probe", F.monotonically_increasing_id()
    )
    unmatched = materialize(unmatched.drop("is_missed"), "unmatched")

    margin = tolerance_seconds + 1

    def to_band(seconds: Column) -> Column:
        return F.floor(seconds / (2 * margin))

    length = F.col("length")
    probes = (
        unmatched.withColumns({"name": folded("artist"), "heard": folded("song")})
        .select("probe", "length", "name", "heard", F.col("heard").alias("text"))
        .withColumn(
            "band",
            F.explode(F.sequence(to_band(length - margin), to_band(length + margin))),
        )
    )
    catalog_entries = (
        records.filter(all_not_null("song_id", *RECORD_FIELDS))
        .groupBy(
            folded("artist_name").alias("name"),
            folded("title").alias("listed"),
            "duration",
        )
        .agg(F.min("song_id").alias("song_id"))
        .withColumn("text", F.col("listed"))
        .withColumn("band", to_band(F.col("duration")))
    )
    candidates = (
        find_candidate_pairs(probes, catalog_entries, ["name", "band"], max_edits)
        .withColumn("apart", F.abs(F.col("duration") - length))
        .filter(F.col("apart") <= tolerance_seconds)
        .withColumn("edits", F.levenshtein("heard", "listed", max_edits))
        .filter(F.col("edits") >= 0)
    )
    best_matches = first_per_group(candidates, ["probe"], ["edits", "apart", "song_id"])
    return unmatched.join(
        best_matches.select("probe", "song_id", "edits"), "probe", "left"
    ).drop("probe")


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays the exact join misses due to case, whitespace, or minor typos or length drift."""
    return find_closest_catalog_matches(
        feeds.listen_events(spark, data_dir), feeds.song_records(spark, data_dir)
    )
