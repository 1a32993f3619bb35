"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge list never
grows, and the number of iterations is polylogarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.operators.frames import explode_variants
from spinmart.operators.joins import lookup_join
from spinmart.storage.scratch import Scratch, materialize


def with_component(
    nodes: DataFrame, node_col: str, edge_list: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the minimum node ID in its connected component.

    `edge_list` must have two columns, one for each endpoint.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    with Scratch(nodes.sparkSession, "components") as scratch:
        edges = scratch.save(edges.filter(F.col("high") != F.col("low")).distinct())
        while not _is_forest_of_stars(edges):
            for step in (_large_star, _small_star):
                edges = scratch.save(
                    step(edges, scratch.save(_find_min_neighbours(edges)))
                )
        labelled = lookup_join(
            nodes, edges.toDF(node_col, output_col), [node_col], "left"
        )
        return materialize(
            labelled.withColumn(output_col, F.coalesce(output_col, node_col)),
            "components",
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(
        edges, lowest.withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, lowest, ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        explode_variants(
            {"node": F.col("high"), "is_high": True},
            {"node": F.col("low"), "is_high": False},
        )
    )
    not_converged = F.bool_or("is_high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
