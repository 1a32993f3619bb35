"""Candidate generation for edit-distance similarity joins.

If a string is split into k + 1 segments, k edits leave at least one intact, shifted by a small,
bounded offset. Joining on segments therefore finds every similar string without comparing all
pairs. See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2012).

This replicates each probe row for every possible segment position, so only large blocks are keyed
on segments; the others are joined directly. When many strings share a segment, as numbered titles
do, that segment is removed and the block is split again on the segments of the remaining text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.operators.frames import union_all
from spinmart.operators.joins import lookup_join
from spinmart.storage.scratch import materialize

LARGE_BLOCK_THRESHOLD = 500


def find_candidate_pairs(
    probes: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_edits: int,
    crowded_block: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return candidate pairs with equal `on` keys, including all with `text` within `max_edits`.

    The result has all columns from both sides except `text`. Very similar strings share several
    segments and can produce duplicate pairs. `crowded_block` is the size above which a block is
    split, and affects only performance.
    """
    probe_positions = [
        (length_diff, segment_index, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    lookup_positions = [(0, segment_index, 0) for segment_index in range(max_edits + 1)]

    blocking_keys, candidates = [*on, "piece"], []
    probes, lookup = (
        df.filter(F.isnotnull("text")).withColumn("piece", F.lit(0))
        for df in (probes, lookup)
    )
    splittable = lookup = materialize(lookup, "entries")
    while True:
        block_sizes = splittable.groupBy(*blocking_keys).count()
        large_blocks = materialize(
            block_sizes.filter(F.col("count") > crowded_block), "crowded-blocks"
        )
        if large_blocks.isEmpty():
            return union_all([*candidates, _pairs(probes, lookup, blocking_keys)])
        flagged_dfs = [
            lookup_join(df, large_blocks, blocking_keys, "left")
            for df in (probes, lookup)
        ]
        candidates.append(
            _pairs(*(df.filter(F.isnull("count")) for df in flagged_dfs), blocking_keys)
        )
        probes, lookup = (
            df.filter(F.isnotnull("count")).drop("count") for df in flagged_dfs
        )
        probes = _with_segment_keys(
            materialize(probes.distinct(), "segments"), probe_positions, max_edits + 1
        )
        lookup = materialize(
            _with_segment_keys(lookup, lookup_positions, max_edits + 1), "segments"
        )
        splittable = lookup.filter(F.length("text") > max_edits)


def _pairs(probes: DataFrame, lookup: DataFrame, blocking_keys: list[str]) -> DataFrame:
    probes, lookup = (df.drop("text", "count") for df in (probes, lookup))
    return lookup_join(probes, lookup, blocking_keys, repeats=True).drop("piece")


def _with_segment_keys(
    df: DataFrame, positions: list[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Emit a row per valid position, with that segment hashed into `piece` and removed from `text`.

    A position `(length_diff, segment_index, shift)` identifies segment `segment_index` of a string
    that is `length_diff` code points shorter, offset by `shift`.
    """
    positions_array = F.expr(
        f"array({', '.join(f'array{position}' for position in positions)})"
    )
    text, position = F.col("text"), F.col("place")
    length = F.length(text) - position[0]
    segment_index = position[1]
    shift = position[2]

    def segment_offset(index: Column) -> Column:
        return F.floor(index * length / num_segments).cast("int") + shift

    start = segment_offset(segment_index)
    end = segment_offset(segment_index + 1)
    segment_hash = F.xxhash64(
        "piece", length, segment_index, F.substr(text, start + 1, end - start)
    )
    remaining_text = F.concat(F.left(text, start), F.substr(text, end + 1))
    exploded = df.withColumn("place", F.explode(positions_array))
    in_bounds = exploded.filter((length >= 0) & (start >= 0) & (end <= F.length(text)))
    return in_bounds.withColumns({"piece": segment_hash, "text": remaining_text}).drop(
        "place"
    )
