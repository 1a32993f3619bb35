"""User and artist embeddings in a shared latent space, trained on play counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.learning.vectors import factorize, with_cluster, with_dense_id
from spinmart.operators.joins import lookup_join
from spinmart.parallel import run_in_parallel

EMBEDDING_DIM = 12

_CLUSTER_ITERATIONS = 12


@dataclass(frozen=True)
class Embeddings:
    """User or artist embeddings, stored as a `(key, id)` mapping and `(id, vector)` rows."""

    ids: DataFrame
    vectors: DataFrame

    def clusters(self, k: int, output_col: str) -> DataFrame:
        """Assign each key to one of at most `k` clusters."""
        clustered = with_cluster(
            self.vectors, F.col("vector"), k, output_col, _CLUSTER_ITERATIONS
        )
        return self.ids.join(clustered, "id").drop("id", "vector")


def train_embeddings(play_counts: DataFrame) -> tuple[Embeddings, Embeddings]:
    """Train on `(userid, artist, count)` rows and return the (user, artist) embeddings."""
    user_ids, artist_ids = run_in_parallel(
        play_counts.sparkSession,
        lambda: with_dense_id(
            play_counts.select("userid").distinct(), ["userid"], "id"
        ),
        lambda: with_dense_id(
            play_counts.select("artist").distinct(), ["artist"], "id"
        ),
    )
    indexed_counts = lookup_join(
        play_counts, user_ids.withColumnRenamed("id", "row"), ["userid"]
    )
    indexed_counts = lookup_join(
        indexed_counts, artist_ids.withColumnRenamed("id", "column"), ["artist"]
    )
    user_vectors, artist_vectors = factorize(
        indexed_counts.groupBy("row", "column").sum("count"), EMBEDDING_DIM
    )
    return Embeddings(user_ids, user_vectors), Embeddings(artist_ids, artist_vectors)
