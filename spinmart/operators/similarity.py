"""Exact nearest neighbours by Jaccard similarity of the items' group memberships.

Counting shared groups with a self-join is quadratic in group size, so large groups (the `crowds`
column) are excluded from it. Each is encoded as one bit in a per-item bitmask instead:

* For items that co-occur in a regular group, ANDing their masks gives their shared large groups.
* Any other neighbour shares only large groups and must beat the item's threshold (`bar`), the
  similarity of its worst neighbour so far. This bounds the candidate's group count (`reach`) and
  requires it to be in one of the item's smallest large groups. These two conditions provide the
  join keys, and the join emits only pairs that beat the threshold.
* Candidates are processed in random batches that grow eightfold. Each batch raises the thresholds,
  so an item can expect about seven qualifying candidates per rank, regardless of batch size.
* Among items with the same mask, only the few with the lowest `reach` need to be candidates.

Two costs remain quadratic: mask comparisons within that join, when many items with similar `reach`
share large groups at random, and the self-join of large groups beyond the `MOST_CROWDS` largest.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.functions.predicates import all_of
from spinmart.operators.frames import explode_variants
from spinmart.operators.joins import lookup_join
from spinmart.operators.ranking import top_per_group
from spinmart.storage.scratch import Scratch, materialize

LARGE_GROUP_THRESHOLD = 200
MOST_CROWDS = 1024

_BATCH_GROWTH_FACTOR = 8
_NEIGHBOUR_COLUMNS = ["item", "other", "shared", "similarity"]


def nearest_by_jaccard(
    memberships: DataFrame,
    count: int,
    min_shared: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute `(item, rank, other, shared, similarity)` neighbours from `(group, item)` rows.

    Returns each item's `count` most similar items among those sharing at least `min_shared` groups
    with it. Ties are broken by ascending `other`. `large_group_threshold` affects only performance.
    """
    with Scratch(memberships.sparkSession, "neighbours") as scratch:
        members = scratch.save(memberships.toDF("group", "item").distinct())
        large_groups = scratch.save(
            members.groupBy("group")
            .count()
            .filter(F.col("count") > large_group_threshold)
        )
        largest_groups = large_groups.orderBy(F.desc("count"), "group").take(
            MOST_CROWDS
        )
        bitmask_groups = [row.group for row in reversed(largest_groups)]

        items = scratch.save(_items(members, bitmask_groups, min_shared))
        regular_members = lookup_join(
            members.filter(~F.col("group").isin(bitmask_groups)),
            items.select("item", "id"),
            ["item"],
        )
        pairs = _count_cooccurrences(
            lookup_join(regular_members, large_groups, ["group"], "left"),
            large_group_threshold,
        )
        pairs = pairs.filter(F.col("met") + len(bitmask_groups) >= min_shared)
        masks = items.drop("crowds")
        pairs = lookup_join(
            lookup_join(pairs, masks, ["id"]),
            _prefix_other_columns(masks),
            ["other_id"],
        )
        neighbours = _best(_score_pairs(pairs, F.col("met"), min_shared), count)

        if len(bitmask_groups) >= min_shared:
            query_items = items.filter(F.size("crowds") >= min_shared)
            candidates = top_per_group(
                query_items, ["crowds"], ["reach", "item"], count + 1, "rank"
            )
            for batch in _split_into_batches(
                scratch.save(candidates.drop("rank")), _BATCH_GROWTH_FACTOR * count
            ):
                neighbours = scratch.save(neighbours)
                qualifying_pairs = _find_pairs_above_threshold(
                    query_items, batch, neighbours, count, min_shared
                )
                neighbours = _merge_top_neighbours(neighbours, qualifying_pairs, count)
        return materialize(
            neighbours.select("item", "rank", *_NEIGHBOUR_COLUMNS[1:]), "neighbours"
        )


def _items(members: DataFrame, bitmask_groups: list, min_shared: int) -> DataFrame:
    """Return the group count, large-group indexes, bitmasks and numeric ID of each item.

    Items in fewer than `min_shared` groups cannot have a neighbour and are dropped.
    """
    bit_index = F.lit(None).cast("int")
    if bitmask_groups:
        position = F.array_position(F.lit(bitmask_groups), F.col("group")) - 1
        bit_index = F.when(F.col("group").isin(bitmask_groups), position.cast("int"))
    masks = [
        F.expr(
            f"bit_or(IF(crowd DIV 64 = {word}, shiftleft(1L, crowd), 0L)) AS mask_{word}"
        )
        for word in range(len(bitmask_groups) // 64 + 1)
    ]
    sorted_indexes = F.sort_array(F.collect_list("crowd"))
    return (
        members.withColumn("crowd", bit_index)
        .groupBy("item")
        .agg(F.count("*").alias("reach"), sorted_indexes.alias("crowds"), *masks)
        .filter(F.col("reach") >= min_shared)
        .withColumn("id", F.monotonically_increasing_id())
    )


def _count_cooccurrences(members: DataFrame, tile_size: int) -> DataFrame:
    """Count the groups shared by each pair of items, returning each pair in both directions.

    Large groups that did not fit in the bitmask are self-joined in tiles to spread them over tasks.
    """
    num_tiles = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    tiled = members.select(
        "group",
        F.pmod(F.xxhash64("id"), num_tiles).alias("row"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("column"),
        "id",
    )
    item_id, other_id = F.col("id"), F.col("other_id")
    return (
        tiled.join(
            tiled.toDF("group", "column", "row", "other_id"), ["group", "row", "column"]
        )
        .filter(item_id < other_id)
        .groupBy(item_id, other_id)
        .agg(F.count("*").alias("met"))
        .select(
            explode_variants(
                {"id": item_id, "other_id": other_id},
                {"id": other_id, "other_id": item_id},
            ),
            "met",
        )
    )


def _prefix_other_columns(items: DataFrame, *keys: str) -> DataFrame:
    return items.toDF(
        *(name if name in keys else f"other_{name}" for name in items.columns)
    )


def _intersect_masks(pairs: DataFrame) -> list[Column]:
    mask_columns = [name for name in pairs.columns if name.startswith("mask_")]
    return [F.col(mask).bitwiseAND(F.col(f"other_{mask}")) for mask in mask_columns]


def _score_pairs(pairs: DataFrame, cooccurrences: Column, min_shared: int) -> DataFrame:
    """Add `other`, `shared` and `similarity`, given each pair's co-occurrences in regular groups.

    Self-pairs and pairs sharing fewer than `min_shared` groups are dropped.
    """
    shared_count = sum(map(F.bit_count, _intersect_masks(pairs)), cooccurrences)
    similarity = shared_count / (F.col("reach") + F.col("other_reach") - shared_count)
    valid_pairs = pairs.filter(
        (shared_count >= min_shared) & (F.col("id") != F.col("other_id"))
    )
    return valid_pairs.withColumns(
        {
            "other": F.col("other_item"),
            "shared": shared_count.cast("bigint"),
            "similarity": similarity,
        }
    )


def _best(scored: DataFrame, count: int) -> DataFrame:
    order_by = [F.desc("similarity"), "other"]
    return top_per_group(
        scored.select(_NEIGHBOUR_COLUMNS), ["item"], order_by, count, "rank"
    )


def _merge_top_neighbours(
    neighbours: DataFrame, scored: DataFrame, count: int
) -> DataFrame:
    """Merge newly scored pairs into each item's top `count` neighbours.

    A pair scored both with and without its regular-group co-occurrences keeps the higher score.
    """
    grouped = (
        neighbours.select(_NEIGHBOUR_COLUMNS)
        .union(scored.select(_NEIGHBOUR_COLUMNS))
        .groupBy("item", "other")
    )
    return _best(
        grouped.agg(*(F.max(name).alias(name) for name in ("shared", "similarity"))),
        count,
    )


def _split_into_batches(
    candidates: DataFrame, initial_size: int
) -> Iterator[DataFrame]:
    total = candidates.count()
    start = 0
    end = initial_size
    while start < total:
        yield candidates.filter(
            F.pmod(F.xxhash64("item"), F.lit(total)).between(start, end - 1)
        )
        start, end = end, _BATCH_GROWTH_FACTOR * end


def _find_pairs_above_threshold(
    query_items: DataFrame,
    candidates: DataFrame,
    neighbours: DataFrame,
    count: int,
    min_shared: int,
) -> DataFrame:
    """Return the pairs that beat the query item's threshold on shared large groups alone."""
    thresholds = neighbours.filter(F.col("rank") == count).selectExpr(
        "item", "similarity bar", "other last"
    )
    query_items = lookup_join(query_items, thresholds, ["item"], "left").fillna(
        {"bar": 0.0}
    )

    def to_band(group_count: Column) -> Column:
        return F.floor(F.log2(group_count))

    threshold = F.col("bar")
    num_large_groups = F.size("crowds")
    min_groups = F.greatest(
        F.floor(threshold * F.col("reach")), F.lit(min_shared)
    ).cast("int")
    (max_candidate_groups,) = candidates.agg(F.max("reach")).first()
    max_groups = F.least(
        F.try_divide(num_large_groups, threshold) + 1, F.lit(max_candidate_groups or 0)
    )
    query_items = (
        query_items.filter(min_groups <= F.least(num_large_groups, max_groups))
        .withColumn(
            "crowd", F.explode(F.slice("crowds", 1, num_large_groups - min_groups + 1))
        )
        .withColumn(
            "band", F.explode(F.sequence(to_band(min_groups), to_band(max_groups)))
        )
    )
    candidates = candidates.select(
        "*", F.explode("crowds").alias("crowd"), to_band("reach").alias("band")
    )
    join_keys = ["crowd", "band"]
    prefixed_candidates = _prefix_other_columns(candidates.drop("crowds"), *join_keys)
    pairs = lookup_join(
        query_items.drop("crowds"), prefixed_candidates, join_keys, repeats=True
    )
    wins_tie = F.isnull("last") | (F.col("other") < F.col("last"))
    beats_threshold = (F.col("similarity") > threshold) | (
        F.col("similarity") == threshold
    ) & wins_tie
    return _score_pairs(
        pairs.filter(_is_first_shared_large_group(pairs)), F.lit(0), min_shared
    ).filter(beats_threshold)


def _is_first_shared_large_group(pairs: DataFrame) -> Column:
    lower_bits_sql = "IF(crowd DIV 64 = {0}, ~shiftleft(-1L, crowd), IF(crowd DIV 64 > {0}, -1L, 0L))"
    return all_of(
        shared_mask.bitwiseAND(F.expr(lower_bits_sql.format(word))) == 0
        for word, shared_mask in enumerate(_intersect_masks(pairs))
    )
