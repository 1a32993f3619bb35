"""Exact Jaccard set similarity join using prefix filtering.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). When shingles
are globally ordered by ascending frequency, similar sets must share a shingle in their prefixes.
Sets are joined on prefix shingles, pruned by length, positional and suffix filters, and verified
once per pair.
"""

from functools import partial
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinmart.llm.batches import (
    to_list_array,
    from_list_array,
    map_slices,
    lengths_to_offsets,
)
from spinmart.operators.components import with_component
from spinmart.operators.frames import empty_frame, select_with_pushdown_barrier
from spinmart.operators.joins import lookup_join
from spinmart.storage.scratch import Scratch

# Each suffix is split into 256 fixed buckets. One bit per bucket stores the parity of its size.
_PARITY_COLUMNS = [f"parities_{word}" for word in range(4)]
_ENTRY_COLUMNS = ["set_id", "size", "rest", *_PARITY_COLUMNS]

# Below this many comparisons per entry, checking all remaining pairs costs less than more hubs.
_COMPARISONS_PER_ENTRY = 100


class PrefixJoin:
    """Self-join of `sets` (`set_id`, `shingles`) on a Jaccard similarity of at least `percent`.

    An entry is one shingle in a set's prefix. `rest` is the suffix length, including that shingle.
    """

    def __init__(self, sets: DataFrame, percent: int, scratch: Scratch):
        self._sets = sets
        self._percent = percent
        self._save = scratch.save
        occurrences = sets.select(
            "set_id",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        # A shingle that occurs once cannot match. It only shifts the positions of the others.
        shared = self._save(occurrences.groupBy("shingle").count().filter("count > 1"))
        by_set = lookup_join(occurrences, shared, ["shingle"]).groupBy("set_id", "size")
        shared_by_set = by_set.agg(
            F.collect_list(F.struct("shingle", "count")).alias("shared")
        )

        fields = ", ".join(
            f"{name} bigint" for name in ("shingle", "rest", *_PARITY_COLUMNS)
        )
        prefix = map_slices(
            "shared.shingle",
            partial(_build_prefix_entries, percent=percent),
            f"array<struct<{fields}>>",
            "shared.count",
            "size",
        )
        size = F.col("size").cast("bigint")
        self.entries = self._save(
            shared_by_set.select("set_id", size, F.inline(prefix))
        )

    def links(self) -> DataFrame:
        """Return all matching pairs: `set_id`, `other_set_id`, `n_common` and `n_union`."""
        singletons = self.entries.withColumns(
            {"component": F.col("set_id"), "is_outside": F.lit(True)}
        )
        return self._verified(self._save(self._all_candidates(singletons)))

    def components(self) -> DataFrame:
        """Label each `set_id` with its connected `component`, without enumerating every edge.

        Sets sharing a shingle are first compared with a single hub, which connects a cluster of
        near duplicates in linear time. This repeats as long as it halves the remaining comparisons.
        Every pair that could still merge two components is then checked, so the result is exact.
        """
        labels = self._sets.select("set_id", F.col("set_id").alias("component"))
        entries = self.entries.withColumn("component", F.col("set_id"))
        checked = empty_frame(labels.sparkSession, "set_id bigint, other_set_id bigint")
        # Start with the set that has the fewest rarer shingles, the most likely cluster center.
        hub_order = F.col("size") / F.col("rest")
        previous_cost = inf
        for iteration in count():
            pairs = self._untried(self._hub_candidates(entries, hub_order), checked)
            labels = self._merged(labels, pairs, iteration > 0)
            checked = checked.union(pairs)
            entries, cost, n_entries = self._unsettled(entries, labels)
            if cost <= _COMPARISONS_PER_ENTRY * n_entries or cost > previous_cost / 2:
                break
            hub_order = F.struct(
                ~F.col("is_outside"), F.xxhash64("set_id", F.lit(iteration))
            )
            previous_cost = cost
        if not cost:
            return labels
        return self._merged(
            labels, self._untried(self._all_candidates(entries), checked), True
        )

    def _may_link(self) -> Column:
        """Build the filters that every matching pair passes at its first shared shingle."""
        size = F.col("size")
        other_size = F.col("other_size")

        def meets_threshold(overlap: Column) -> Column:
            return (100 + self._percent) * overlap >= self._percent * (
                size + other_size
            )

        length_filter = meets_threshold(F.least(size, other_size))
        positional_filter = meets_threshold(F.least("rest", "other_rest"))
        # A bucket whose parity differs contains at least one shingle missing from one suffix.
        min_mismatches = sum(
            F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}")))
            for p in _PARITY_COLUMNS
        )
        suffix_filter = meets_threshold(
            F.shiftright(F.col("rest") + F.col("other_rest") - min_mismatches, 1)
        )
        is_cross_component = F.col("component") != F.col("other_component")
        return is_cross_component & length_filter & positional_filter & suffix_filter

    def _is_early(self) -> Column:
        """Check whether an entry is in the shorter indexing prefix used by a pair's smaller set."""
        return (100 + self._percent) * F.col("rest") >= 2 * self._percent * F.col(
            "size"
        )

    def _pairs(self, joined: DataFrame) -> DataFrame:
        id_cols = ("set_id", "other_set_id")
        candidates = joined.filter(self._may_link()).select(
            F.least(*id_cols), F.greatest(*id_cols)
        )
        return candidates.toDF(*id_cols).distinct()

    def _untried(self, pairs: DataFrame, checked: DataFrame) -> DataFrame:
        return self._save(pairs.join(checked, checked.columns, "left_anti"))

    def _hub_candidates(self, entries: DataFrame, order: Column) -> DataFrame:
        hub = F.min_by(F.struct(*_alias_as_other()), F.struct(order, "set_id")).alias(
            "hub"
        )
        hubs = entries.filter(self._is_early()).groupBy("shingle").agg(hub)
        hubs = self._save(hubs.select("shingle", "hub.*"))
        return self._pairs(lookup_join(entries, hubs, ["shingle"]))

    def _all_candidates(self, entries: DataFrame) -> DataFrame:
        """Pair sets sharing a shingle, unless both are in that shingle's largest component."""
        smaller = entries.filter(self._is_early()).withColumnRenamed(
            "is_outside", "lane"
        )
        join_flags = F.when(F.col("is_outside"), F.lit([True, False])).otherwise(
            F.lit([True])
        )
        larger = entries.select(
            "shingle", F.explode(join_flags).alias("lane"), *_alias_as_other()
        )
        joined = lookup_join(smaller, larger, ["shingle", "lane"], repeats=True)
        is_ordered = F.array("size", "set_id") < F.array("other_size", "other_set_id")
        return self._pairs(joined.filter(is_ordered))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sizes = select_with_pushdown_barrier(
            _join_pair_details(pairs, self._sets),
            *pairs.columns,
            F.size(F.array_intersect("shingles", "other_shingles"))
            .cast("long")
            .alias("n_common"),
            (F.size("shingles") + F.size("other_shingles")).alias("n_both"),
        )
        overlaps = sizes.withColumn(
            "n_union", F.col("n_both") - F.col("n_common")
        ).drop("n_both")
        return self._save(
            overlaps.filter(f"100 * n_common >= {self._percent} * n_union")
        )

    def _merged(
        self, labels: DataFrame, pairs: DataFrame, has_components: bool
    ) -> DataFrame:
        """Merge the components connected by verified pairs and return the updated labels."""
        edges = self._verified(pairs).select(*pairs.columns)
        if edges.isEmpty():
            return labels
        if has_components:
            edges = _join_pair_details(edges, labels).select(
                "component", "other_component"
            )
        merged = with_component(labels, "component", edges, "merged")
        return merged.select("set_id", F.col("merged").alias("component"))

    def _unsettled(
        self, entries: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, float, int]:
        """Return entries whose shingle spans components, remaining comparisons and entry count."""
        entries = entries.select("shingle", *_ENTRY_COLUMNS)
        projected = entries.select(
            "shingle", "set_id", self._is_early().alias("is_early")
        )
        by_component = lookup_join(projected, labels, ["set_id"]).groupBy(
            "shingle", "component"
        )
        by_component = by_component.agg(
            F.count("*").alias("n"), F.count_if("is_early").alias("early")
        )
        largest = F.max(F.struct("n", "component", "early"))
        cost = (
            F.sum("early").cast("double") * F.sum("n")
            - largest.early.cast("double") * largest.n
        )
        shingles = by_component.groupBy("shingle").agg(
            largest.component.alias("largest"),
            cost.alias("work"),
            F.sum("n").alias("n"),
        )
        shingles = self._save(shingles.filter("work > 0"))
        cost, n_entries = shingles.agg(F.sum("work"), F.sum("n")).first()

        remaining = lookup_join(
            entries, shingles.select("shingle", "largest"), ["shingle"]
        )
        remaining = lookup_join(remaining, labels, ["set_id"])
        remaining = remaining.withColumn(
            "is_outside", F.col("component") != F.col("largest")
        )
        return self._save(remaining.drop("largest")), cost or 0, n_entries or 0


def _alias_as_other() -> list[Column]:
    return [
        F.col(name).alias(f"other_{name}") for name in (*_ENTRY_COLUMNS, "component")
    ]


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    other_details = details.toDF(*(f"other_{name}" for name in details.columns))
    return lookup_join(
        lookup_join(pairs, details, ["set_id"]), other_details, ["other_set_id"]
    )


def _build_prefix_entries(
    shared: pa.Array, counts: pa.Array, sizes: pa.Array, percent: int
) -> pa.Array:
    """Build each set's prefix entries from its shared shingles and their corpus frequencies."""
    (shingles, offsets), (counts, _) = from_list_array(shared), from_list_array(counts)
    entries = []
    for start, stop, size in zip(offsets, offsets[1:], sizes.to_pylist()):
        set_shingles = shingles[start:stop]
        by_frequency_desc = set_shingles[
            np.lexsort((set_shingles, counts[start:stop]))[::-1]
        ]
        suffix_lengths = np.arange(1, len(set_shingles) + 1)
        word, bit = np.divmod(by_frequency_desc % (64 * len(_PARITY_COLUMNS)), 64)
        bitmasks = np.zeros((len(set_shingles), len(_PARITY_COLUMNS)), np.int64)
        bitmasks[suffix_lengths - 1, word] = 1 << bit
        columns = np.column_stack(
            [by_frequency_desc, suffix_lengths, np.bitwise_xor.accumulate(bitmasks)]
        )
        entries.append(columns[100 * suffix_lengths >= percent * size])
    columns = [np.ascontiguousarray(column) for column in np.concatenate(entries).T]
    structs = pa.StructArray.from_arrays(columns, ["shingle", "rest", *_PARITY_COLUMNS])
    return to_list_array(structs, lengths_to_offsets(list(map(len, entries))))
