"""Cluster ids that refer to the same artist or recording using connected components.

To avoid a pairwise self-join, ids that share a name are each linked to the smallest id with that
name. This yields the same components with one edge per id and name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.predicates import all_not_null
from spinmart.functions.text import folded
from spinmart.operators.components import with_component
from spinmart.operators.joins import lookup_join
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize


def group_artists(records: DataFrame) -> DataFrame:
    """Assign each artist id to a group of ids transitively connected by shared normalized names."""
    normalized_name = F.nullif(folded("artist_name"), F.lit("")).alias("name")
    names = (
        records.filter(F.col("artist_id") != "")
        .select("artist_id", normalized_name)
        .distinct()
    )
    names = materialize(names, "artist-names")
    min_ids = names.groupBy("name").agg(F.min("artist_id").alias("anchor"))
    edges = lookup_join(names, min_ids, ["name"]).select("artist_id", "anchor")

    components = with_component(names, "artist_id", edges, "group_id")
    sizes = components.groupBy("group_id").agg(
        F.count_distinct("artist_id").alias("group_size"),
        F.count_distinct("name").alias("group_names"),
    )
    members = components.select("artist_id", "group_id").distinct()
    return lookup_join(members, sizes, ["group_id"]).select("artist_id", *sizes.columns)


def group_recordings(records: DataFrame) -> DataFrame:
    """Map each song id to a canonical id, the smallest among its transitive matches.

    Records match if their normalized title and artist name are equal and their durations differ by
    at most one second. Records are bucketed by rounded duration: those within a bucket always
    match, and two buckets are linked if and only if their closest durations are within one second.
    """
    valid_records = records.filter(F.col("song_id") != "")
    bucket_keys = ["title", "artist", "second"]
    normalized = valid_records.select(
        "song_id",
        folded("title").alias("title"),
        folded("artist_name").alias("artist"),
        F.rint("duration").alias("second"),
        "duration",
    ).filter(
        (F.col("title") != "") & (F.col("artist") != "") & all_not_null("duration")
    )
    buckets = normalized.groupBy(*bucket_keys).agg(
        F.min("song_id").alias("anchor"),
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
    )
    buckets = materialize(buckets, "recording-cells")

    # `rint` rounds half to even, so durations one second apart can be two buckets apart.
    next_buckets = F.explode(F.array(F.col("second") + 1, F.col("second") + 2)).alias(
        "second"
    )
    lower_buckets = buckets.select(
        "title", "artist", next_buckets, F.col("anchor").alias("song_id"), "longest"
    )
    is_within_tolerance = F.col("shortest") - F.col("longest") <= 1
    inter_bucket = lower_buckets.join(buckets.drop("longest"), bucket_keys).filter(
        is_within_tolerance
    )
    intra_bucket = lookup_join(normalized, buckets, bucket_keys)
    edges = intra_bucket.select("song_id", "anchor").union(
        inter_bucket.select("song_id", "anchor")
    )

    song_ids = valid_records.select("song_id").distinct()
    components = with_component(song_ids, "song_id", edges, "canonical_id")
    sizes = components.groupBy("canonical_id").agg(F.count("*").alias("group_size"))
    return lookup_join(components, sizes, ["canonical_id"]).select(
        "song_id", *sizes.columns
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog artist ids that may refer to the same artist."""
    return group_artists(feeds.song_records(spark, data_dir))


def duplicate_song_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map song ids of the same recording to a canonical id to prevent join fan-out on plays."""
    return group_recordings(feeds.song_records(spark, data_dir))
