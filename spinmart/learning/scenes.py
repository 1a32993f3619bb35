"""Community detection on artists with shared listeners, as a proxy for missing catalog genres.

Artist embeddings are first split into more clusters than the expected number of communities.
Clusters are then merged while modularity increases (Newman, 2004), which sets the final count.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.learning.tastes import train_embeddings
from spinmart.models.events import plays
from spinmart.operators.joins import lookup_join
from spinmart.sources import feeds
from spinmart.storage.scratch import Scratch, materialize

MAX_COMMUNITIES = 32


def detect_communities(
    events: DataFrame, max_communities: int = MAX_COMMUNITIES
) -> DataFrame:
    """Return each played artist with their community, its size and its top artist by listeners."""
    artist_plays = plays(events, "userid", "artist")
    with Scratch(events.sparkSession, "heard") as scratch:
        play_counts = scratch.save(artist_plays.groupBy("userid", "artist").count())
        _, embeddings = train_embeddings(play_counts)
        listener_counts = play_counts.groupBy("artist").agg(
            F.count("*").alias("listeners")
        )
        clustered = materialize(
            embeddings.clusters(max_communities, "cluster").join(
                listener_counts, "artist"
            ),
            "clusters",
        )
        community_ids = merge_by_modularity(
            _compute_cluster_affinity(
                lookup_join(play_counts, clustered, ["artist"]), max_communities
            )
        )

    assignments = clustered.withColumn(
        "community_id", F.lit(community_ids)[F.col("cluster")]
    )
    # At most `max_communities` rows, so it is small enough to broadcast.
    communities = assignments.groupBy("community_id").agg(
        F.count("*").alias("community_size"),
        F.min_by("artist", F.struct(-F.col("listeners"), "artist")).alias(
            "leading_artist"
        ),
    )
    return assignments.join(F.broadcast(communities), "community_id").select(
        "artist", "listeners", *communities.columns
    )


def _compute_cluster_affinity(play_counts: DataFrame, num_clusters: int) -> np.ndarray:
    """Compute the cluster affinity matrix from each user's artist counts per cluster.

    Each artist a user plays contributes one unit of weight, split across their other artists.
    A user's `mix` has at most one entry per cluster, and the result has one per cluster pair.
    """
    user_histograms = (
        play_counts.groupBy("userid", "cluster")
        .agg(F.count("*").alias("artists"))
        .groupBy("userid")
        .agg(
            F.collect_list(F.struct("cluster", "artists")).alias("mix"),
            F.sum("artists").alias("all"),
        )
        .filter(F.col("all") > 1)
    )
    a, b = F.col("a"), F.col("b")
    other_artist_count = b.artists - (a.cluster == b.cluster).cast("int")
    pair_weights = (
        user_histograms.withColumn("a", F.explode("mix"))
        .withColumn("b", F.explode("mix"))
        .groupBy(a.cluster, b.cluster)
        .agg(F.sum(a.artists * other_artist_count / (F.col("all") - 1)))
    )
    affinity = np.zeros((num_clusters, num_clusters))
    for row, column, weight in pair_weights.collect():
        affinity[row, column] = weight
    return affinity


def merge_by_modularity(affinity: np.ndarray) -> list[int]:
    """Greedily merge clusters while modularity increases. Return each cluster's community ID."""
    edge_fractions = affinity / max(affinity.sum(), 1e-12)
    modularity_matrix = edge_fractions - np.outer(
        edge_fractions.sum(axis=1), edge_fractions.sum(axis=0)
    )
    labels = np.arange(len(affinity))
    while True:
        membership = np.eye(len(affinity))[labels]
        gains = np.triu(membership.T @ modularity_matrix @ membership, 1)
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= 0:
            return np.unique(labels, return_inverse=True)[1].tolist()
        labels[labels == source] = target


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities among the artists in the activity log."""
    return detect_communities(feeds.listen_events(spark, data_dir))
