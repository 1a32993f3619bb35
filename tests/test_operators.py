"""Compare skew-safe operators with brute-force implementations on inputs with a hot key."""

from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import functions as F

from spinmart.operators import similarity
from spinmart.operators.components import with_component
from spinmart.operators.edit_distance import find_candidate_pairs
from spinmart.operators.joins import lookup_join, salted_join
from spinmart.operators.pagerank import pagerank
from spinmart.operators.ranking import deduplicate_by_key, top_per_group
from spinmart.operators.similarity import nearest_by_jaccard
from spinmart.operators.upsert import missing_rows, upsert
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_local_df,
    get_physical_plan,
    collect_sorted_rows,
)

HOUR_MS = 3_600_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and one in 15 has a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 10 != 1, row_id % 500)
    ids_df = spark.range(0, 30_000, numPartitions=32)
    return ids_df.select(key.alias("key"), (key * 2).alias("value"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = create_local_df(
        spark, "key bigint, name string", [(0, "a"), (0, "a"), (7, "b"), (None, "c")]
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], how, rows_per_salt=100)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how).toArrow())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_with_skewed_lookup_matches_plain_join(spark, skewed, how):
    left_df = create_local_df(spark, "key bigint", [(0,), (0,), (7,), (999,), (None,)])
    joined_df = salted_join(
        left_df, skewed, ["key"], how, repeats=True, rows_per_salt=100
    )
    assert_same_rows(joined_df, left_df.join(skewed, "key", how).toArrow())


@pytest.mark.parametrize("partitions", [1, 32])
@pytest.mark.parametrize("hot_side", ["rows", "lookup"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, without_broadcasts, hot_side, partitions
):
    keys_df = spark.range(500).toDF("key")
    skewed = skewed.coalesce(partitions)
    join_inputs = (skewed, keys_df) if hot_side == "rows" else (keys_df, skewed)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = salted_join(
            *join_inputs, ["key"], "left", hot_side == "lookup", rows_per_salt=100
        )
        hot_key_df = joined_df.select(F.spark_partition_id(), "key").filter("key = 0")
        rows_per_partition = Counter(hot_key_df.toArrow()[0].to_pylist())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_per_partition.total() == skewed.filter("key = 0").count()
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_salted_join_computes_expensive_input_once(spark, skewed):
    joined_df = salted_join(
        skewed.groupBy("key").count(), spark.range(9).toDF("key"), ["key"]
    )
    assert "Aggregate" not in get_physical_plan(joined_df) and joined_df.count() == 8


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError):
        salted_join(skewed, spark.range(1).select(F.lit(0).alias("key")), ["key"])


def test_struct_join_keys_may_differ_in_nullability(spark):
    non_nullable_df = spark.range(1).select(F.struct("id").alias("key"))
    nullable_df = create_local_df(spark, "id bigint", [(0,), (None,)]).select(
        F.struct("id").alias("key")
    )
    assert salted_join(non_nullable_df, nullable_df, ["key"]).count() == 1


def test_lookup_join_broadcasts_only_small_tables(spark, skewed):
    small_df, large_df = (spark.range(size).toDF("key") for size in (100, 10**9))
    assert "Broadcast" in get_physical_plan(
        lookup_join(skewed, small_df, ["key"], "left")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(skewed, large_df, ["key"], "left")
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["key"], ["value"], 3, "rank"))
    assert "Partial" in plan[plan.index("Exchange") :].split("WindowGroupLimit")[1]


def test_deduplication_keeps_smallest_row_with_nulls_last(spark):
    rows = [(1, None), (1, "b"), (1, "a"), (None, "z"), (None, "y"), (2, None)]
    deduplicated_df = deduplicate_by_key(
        create_local_df(spark, "key bigint, name string", rows), "key"
    )
    assert collect_sorted_rows(deduplicated_df) == [(None, "y"), (1, "a"), (2, None)]


@pytest.fixture
def timeline():
    rng = Random(1)
    keys = [0, 0, 1, 2, 3]
    step_sizes_ms = [1, HOUR_MS // 3]
    return sorted(
        (rng.choice(keys), rng.randrange(-40, 40) * rng.choice(step_sizes_ms), n)
        for n in range(400)
    )


def test_connected_components_on_chain_star_and_random_graphs(
    spark, without_broadcasts
):
    rng = Random(2)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 200)), (5, 5)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    nodes_df = spark.range(310).toDF("node")
    components_df = with_component(
        nodes_df, "node", create_local_df(spark, "a bigint, b bigint", edges), "root"
    )
    assert_same_rows(components_df, brute_force.components(range(310), edges).items())


@pytest.mark.parametrize("dead_ends", [0, 5])
def test_pagerank_matches_brute_force_when_high_degree_nodes_are_split(
    spark, without_broadcasts, dead_ends
):
    rng, num_nodes = Random(3), 30
    weights = Counter(
        (n, rng.randrange(num_nodes))
        for n in [*range(num_nodes - dead_ends), *[0] * 40]
    )
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_local_df(
        spark, "source bigint, target bigint, weight bigint", rows
    )
    scores_df = pagerank(
        spark.range(num_nodes).toDF("node"), edges_df, iterations=7, edges_per_slice=4
    )
    assert_same_rows(
        scores_df, brute_force.pagerank(range(num_nodes), weights, 7).items()
    )


def collect_candidate_pairs(spark, texts, **options):
    texts_df = create_local_df(spark, "text string", [(text,) for text in texts])
    join_inputs = (
        texts_df.withColumn(name, F.col("text")) for name in ("probe", "entry")
    )
    return set(
        collect_sorted_rows(
            find_candidate_pairs(*join_inputs, [], 2, **options), "probe", "entry"
        )
    )


@pytest.mark.parametrize("crowded_block", [3, 1000])
def test_candidates_include_all_pairs_within_edit_distance_two(spark, crowded_block):
    texts = [
        "".join(chars) for length in range(8) for chars in product("a𝄞", repeat=length)
    ]
    candidate_pairs = collect_candidate_pairs(spark, texts, crowded_block=crowded_block)
    for pair in product(texts, texts):
        assert pair in candidate_pairs or brute_force.edit_distance(*pair) > 2, pair


def test_shared_title_prefix_does_not_generate_all_pairs(spark):
    rng = Random(5)
    titles = [f"Live session, track {rng.getrandbits(48):012x}" for _ in range(1_000)]
    assert len(collect_candidate_pairs(spark, titles, crowded_block=100)) < 100 * len(
        titles
    )


def test_probes_in_small_blocks_are_not_replicated_per_segment(spark):
    texts_df = create_local_df(spark, "text string", [("the same title",)])
    join_inputs = (
        texts_df.withColumn(name, F.col("text")) for name in ("probe", "entry")
    )
    assert find_candidate_pairs(*join_inputs, [], 2).count() == 1


def jaccard_neighbours(memberships, top_k):
    groups_by_item = defaultdict(set)
    for group, item in memberships:
        groups_by_item[item].add(group)
    for item, item_groups in groups_by_item.items():
        candidates = [
            (
                -len(item_groups & other_groups) / len(item_groups | other_groups),
                other_item,
                len(item_groups & other_groups),
            )
            for other_item, other_groups in groups_by_item.items()
            if other_item != item and len(item_groups & other_groups) >= 2
        ]
        for rank, (negated_score, other_item, num_shared) in enumerate(
            sorted(candidates)[:top_k], 1
        ):
            yield item, rank, other_item, num_shared, -negated_score


@pytest.mark.parametrize(
    "crowd_size, most_crowds", [(3, 1024), (3, 2), (12, 1024), (1000, 1024)]
)
def test_jaccard_neighbours_are_independent_of_large_group_thresholds(
    spark, monkeypatch, crowd_size, most_crowds
):
    monkeypatch.setattr(similarity, "MOST_CROWDS", most_crowds)
    rng = Random(4)
    group_sizes = [80, 80, 60, 20, *(rng.randint(1, 9) for _ in range(120))]
    memberships = [
        (group, item)
        for group, size in enumerate(group_sizes)
        for item in rng.sample(range(max(size, 40)), size)
    ]
    neighbours_df = nearest_by_jaccard(
        create_local_df(spark, "g bigint, i bigint", memberships * 2), 3, 2, crowd_size
    )
    assert_same_rows(neighbours_df, jaccard_neighbours(memberships, 3))


def test_candidate_count_is_bounded_for_overlapping_large_groups(spark, monkeypatch):
    rng = Random(6)
    num_items = 1_500
    candidate_counts = []
    memberships = [
        (group, item)
        for group in range(80)
        for item in rng.sample(range(num_items), 250)
    ]
    original_best = similarity._best

    def spy_best(scored_df, top_k):
        candidate_counts.append(scored_df.count())
        return original_best(scored_df, top_k)

    monkeypatch.setattr(similarity, "_best", spy_best)
    neighbours_df = nearest_by_jaccard(
        create_local_df(spark, "g bigint, i bigint", memberships), 10, 2
    )
    assert_same_rows(neighbours_df, jaccard_neighbours(memberships, 10))
    assert sum(candidate_counts) < 200 * num_items


def test_upsert_replaces_entire_row_including_nulls(spark):
    target_df = create_local_df(
        spark, "key bigint, name string", [(1, "a"), (2, "b"), (3, None), (4, "d")]
    )
    source_df = create_local_df(
        spark, "key bigint, name string", [(2, None), (3, None), (5, None)]
    )
    assert collect_sorted_rows(upsert(target_df, source_df, "key")) == [
        (1, "a", "unchanged"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, "d", "unchanged"),
        (5, None, "inserted"),
    ]


def test_missing_rows_treats_nulls_as_equal(spark):
    source_df = create_local_df(
        spark, "a bigint, b string", [(1, None), (2, "x"), (2, "x"), (None, None)]
    )
    target_df = create_local_df(spark, "b string, a bigint", [(None, 1), ("y", 3)])
    assert collect_sorted_rows(missing_rows(source_df, target_df)) == [
        (None, None),
        (2, "x"),
    ]
