"""Song recommendations using cluster-based collaborative filtering.

Users are clustered by taste (the `circle` column), and each cluster ranks songs by how many of
its members played them. This avoids scoring users against the whole catalog: for a user who has
played h songs, the top h + n entries of a ranking always include n unplayed songs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.functions.clock import midnight_ms
from spinmart.learning.tastes import train_embeddings
from spinmart.models.events import plays
from spinmart.operators.joins import lookup_join
from spinmart.operators.ordered import with_running_total
from spinmart.operators.ranking import top_per_group
from spinmart.sources import feeds
from spinmart.storage.scratch import materialize

NUM_TASTE_CLUSTERS = 16

# Fallback cluster containing every user, used when a user's own cluster has too few songs.
_GLOBAL_CLUSTER = -1
_SONG = ["song", "artist"]
_TIE_BUCKETS = 64
_RANKS_PER_CHUNK = 10_000


def recommend(
    events: DataFrame, top_n: int = 10, num_clusters: int = NUM_TASTE_CLUSTERS
) -> DataFrame:
    """Return the `top_n` best unplayed songs for each user, or all of them if there are fewer.

    `score` is the fraction of the user's cluster that played the song. For a song from outside
    the cluster, it is the fraction of all users minus 1.
    """
    play_counts = materialize(
        plays(events, "userid", *_SONG).groupBy("userid", *_SONG).count(), "heard"
    )
    user_embeddings, _ = train_embeddings(play_counts)
    rank_limits = play_counts.groupBy("userid").agg(
        (F.count("*") + top_n).alias("depth")
    )
    user_clusters = materialize(
        user_embeddings.clusters(num_clusters, "circle").join(rank_limits, "userid"),
        "circles",
    )

    rankings = materialize(
        _rank_songs_by_cluster(play_counts, user_clusters), "rankings"
    )
    candidates = lookup_join(
        _generate_candidate_ranks(user_clusters, rankings),
        rankings,
        ["circle", "place"],
    )
    unplayed_songs = (
        candidates.join(play_counts, ["userid", *_SONG], "left_anti")
        .groupBy(F.col("userid").alias("user_id"), *_SONG)
        .agg(F.max("score").alias("score"))
    )
    top_songs = top_per_group(
        unplayed_songs, ["user_id"], [F.desc("score"), *_SONG], top_n, "rec_rank"
    )
    return top_songs.select("user_id", "rec_rank", *_SONG, "score")


def _rank_songs_by_cluster(
    play_counts: DataFrame, user_clusters: DataFrame
) -> DataFrame:
    """Return the `score` and rank (`place`) of every song played in each cluster."""
    memberships = user_clusters.select(
        "userid", F.explode(F.array("circle", F.lit(_GLOBAL_CLUSTER)))
    )
    memberships = memberships.toDF("userid", "circle")
    listener_counts = (
        lookup_join(play_counts, memberships, ["userid"])
        .groupBy("circle", *_SONG)
        .count()
    )
    sort_bucket = (
        F.pmod(F.xxhash64(*_SONG), F.lit(_TIE_BUCKETS)) - F.col("count") * _TIE_BUCKETS
    )
    ranked_songs = with_running_total(
        listener_counts, ["circle"], sort_bucket, _SONG, F.lit(1), "place"
    )

    # One row per cluster, so it is small enough to broadcast.
    cluster_sizes = memberships.groupBy("circle").agg(F.count("*").alias("members"))
    score = F.col("count") / F.col("members") - (
        F.col("circle") == _GLOBAL_CLUSTER
    ).cast("int")
    return ranked_songs.join(F.broadcast(cluster_sizes), "circle").select(
        "circle", "place", *_SONG, score.alias("score")
    )


def _generate_candidate_ranks(
    user_clusters: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Generate ranks 1 to `depth` in each user's cluster, and globally if it has too few songs."""
    # One row per cluster, so it is small enough to broadcast.
    song_counts = rankings.groupBy("circle").agg(F.count("*").alias("songs"))
    max_rank = F.col("depth")
    chunk_start = F.col("first")
    candidate_clusters = F.when(
        max_rank <= F.col("songs"), F.array("circle")
    ).otherwise(F.array("circle", F.lit(_GLOBAL_CLUSTER)))
    ranks = F.sequence(
        chunk_start, F.least(chunk_start + (_RANKS_PER_CHUNK - 1), max_rank)
    )
    # A few chunk rows explode into many, so set the partition count to prevent AQE coalescing.
    num_partitions = int(
        user_clusters.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        user_clusters.join(F.broadcast(song_counts), "circle")
        .withColumn("circle", F.explode(candidate_clusters))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_CHUNK)))
        )
        .repartition(num_partitions, "userid", "first")
        .select("userid", "circle", F.explode(ranks).alias("place"))
    )


def song_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2019, 1, 4)
) -> DataFrame:
    """Recommend ten unplayed songs to each user, using only plays before `as_of`."""
    return recommend(
        feeds.listen_events(spark, data_dir).filter(F.col("ts") < midnight_ms(as_of))
    )
