"""Weighted PageRank by power iteration.

All uniformly distributed score, from both teleportation and dangling nodes, is routed through one
virtual pool node. Each iteration is then one join and one aggregation, with no global sum to
collect between iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.operators.frames import union_all
from spinmart.operators.joins import lookup_join, pinned
from spinmart.storage.scratch import Scratch, materialize

EDGES_PER_SLICE = 1_000_000

_POOL_NODE = -1
_CHECKPOINT_INTERVAL = 10


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Add a PageRank `score` column to `nodes`, given `(source, target, weight)` edges.

    `node` IDs must be non-negative. Scores start uniform and always sum to 1. The edges are
    shuffled once and keep that partitioning across iterations. To limit skew, a hub's edges are
    split into slices, and its score is replicated to each slice.
    """
    with Scratch(nodes.sparkSession, "pagerank") as scratch:
        degrees = scratch.save(_compute_out_degrees(nodes, edges, edges_per_slice))
        num_nodes, num_dangling = degrees.agg(
            F.count("*"), F.count_if(F.isnull("total"))
        ).first()
        if num_nodes == num_dangling:
            return nodes.withColumn("score", F.lit(1 / max(num_nodes, 1)))

        pool = nodes.sparkSession.range(
            _POOL_NODE, _POOL_NODE + 1, numPartitions=1
        ).select(
            F.col("id").alias("node"),
            F.ceil(F.lit(num_nodes / edges_per_slice)).alias("slices"),
        )
        slice_counts = union_all([degrees.drop("total"), pool])
        hubs = scratch.save(slice_counts.filter("slices > 1"))
        transitions = scratch.save(
            _assign_slices(
                _build_transitions(edges, degrees, num_nodes, num_dangling, damping),
                hubs,
            )
        )

        pool_score = 1 - damping + damping * num_dangling / num_nodes
        initial_score = F.when(F.col("node") == _POOL_NODE, pool_score).otherwise(
            1 / num_nodes
        )
        scores = slice_counts.withColumn("score", initial_score)
        with pinned(transitions, ["node", "slice"]) as transitions:
            for iteration in range(iterations):
                if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                    scores = scratch.save(scores)
                scores = _iterate(transitions, scores, damping)
            return materialize(nodes.join(scores.drop("slices"), "node"), "pagerank")


def _compute_out_degrees(
    nodes: DataFrame, edges: DataFrame, edges_per_slice: int
) -> DataFrame:
    """Return each node's `total` outgoing weight (null if dangling) and number of `slices`."""
    outgoing = edges.select(F.col("source").alias("node"), "weight")
    return (
        union_all([nodes.select("node"), outgoing])
        .groupBy("node")
        .agg(
            F.sum("weight").alias("total"),
            F.ceil(F.count("*") / edges_per_slice).alias("slices"),
        )
    )


def _build_transitions(
    edges: DataFrame,
    degrees: DataFrame,
    num_nodes: int,
    num_dangling: int,
    damping: float,
) -> DataFrame:
    """Return the `share` of each `node`'s score sent to each `target`, including the pool node.

    The pool holds the score to distribute uniformly in the next iteration, so it must receive its
    share of a dangling node's score in the same iteration that the score reaches that node.
    """
    pool_id = F.lit(_POOL_NODE).cast("bigint")
    totals = degrees.select("node", "total")
    edge_shares = lookup_join(
        edges.withColumnRenamed("source", "node"), totals, ["node"]
    ).select(
        "node", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    edge_shares = materialize(edge_shares, "flows")
    dangling_nodes = materialize(
        totals.filter(F.isnull("total")).select("node").toDF("target"), "dead-ends"
    )
    to_dangling = lookup_join(edge_shares, dangling_nodes, ["target"])
    to_pool = to_dangling.groupBy("node", pool_id).agg(damping * F.sum("share"))
    from_pool = degrees.select(pool_id, "node", F.lit(1 / num_nodes))
    self_loop_share = F.lit(damping * num_dangling / num_nodes)
    pool_self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        pool_id, pool_id, self_loop_share
    )
    return edge_shares.union(to_pool).union(from_pool).union(pool_self_loop)


def _assign_slices(transitions: DataFrame, hubs: DataFrame) -> DataFrame:
    """Assign each transition a `slice` and add its target's number of `slices`.

    Only the few `hubs` have more than one slice, so this does not shuffle the transitions.
    """
    num_slices = F.coalesce("slices", F.lit(1))
    sliced = lookup_join(transitions, hubs, ["node"], "left").select(
        "node",
        F.pmod(F.xxhash64("target"), num_slices).alias("slice"),
        "target",
        "share",
    )
    joined = lookup_join(
        sliced, hubs.withColumnRenamed("node", "target"), ["target"], "left"
    )
    return joined.withColumn("slices", num_slices)


def _iterate(transitions: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    slice_id = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    teleport_score = F.when(F.col("target") == _POOL_NODE, 1 - damping).otherwise(0.0)
    return (
        transitions.join(scores.select("node", slice_id, "score"), ["node", "slice"])
        .groupBy("target", "slices")
        .agg(F.sum(F.col("score") * F.col("share")) + teleport_score)
        .toDF("node", "slices", "score")
    )
