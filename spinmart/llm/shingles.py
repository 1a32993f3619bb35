"""Word shingle sets, and a cheap prefilter that rules out most of them as near-duplicates.

Each shingle is stored as a 64-bit hash, and each set is identified by a 128-bit digest of its hashes.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_128_digest

from spinmart.llm.batches import (
    SLICE_ROWS,
    to_binary_array,
    to_list_array,
    from_binary_array,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    iter_text_slices,
)
from spinmart.llm.columns import sanitize_text
from spinmart.llm.words import hash_ngrams, hash_words, build_translation_table

SHINGLES_PER_BUCKET = 1_000_000

_MULTIPLE_OWNERS = SLICE_ROWS
_ROSTER_DTYPE = np.dtype([("digest", "V16"), ("size", "<i8")])
_WHITESPACE_SPLITTER = build_translation_table(string.whitespace.encode())


class Shingler:
    """Extracts distinct ASCII-lowercased word n-grams. A text under `shingle_size` words is one shingle."""

    def __init__(self, shingle_size: int):
        self._words = shingle_size

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, deduplicated shingle hashes of each text."""
        word_hashes, offsets = hash_words(texts, _WHITESPACE_SPLITTER)
        ngram_hashes = hash_ngrams(word_hashes, self._words)
        shingle_sets = []
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            if stop - start >= self._words:
                sorted_hashes = np.sort(ngram_hashes[start : stop - self._words + 1])
                shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
            else:
                shingle_sets.append(
                    hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
                )
        return shingle_sets

    def shingles(self, text: Column | str) -> Column:
        """Return the text's shingle hashes as an array column."""

        def compute(texts: pa.Array) -> pa.Array:
            sets = self.sets_of(texts)
            return to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )

        return map_texts(text, compute, "array<bigint>")

    def summary(self, text: Column | str) -> Column:
        """Return a struct column with the shingle set's `digest` and `size`."""

        def compute(texts: pa.Array) -> pa.Array:
            summaries = [
                (xxh3_128_digest(hashes), len(hashes)) for hashes in self.sets_of(texts)
            ]
            return pa.array(
                summaries, pa.struct({"digest": pa.binary(), "size": pa.int64()})
            )

        return map_texts(text, compute, "struct<digest binary, size bigint>")


def find_isolated_sets(
    texts_df: DataFrame, shingler: Shingler, percent: int, total_shingles: int
) -> DataFrame:
    """Return the `digest` of sets that share less than `percent` of their shingles with all others.

    The rarest-first prefix of such a set contains only unique shingles, so it has no join matches.
    Finding these first shuffles eight bytes per shingle and lets most of a corpus skip the join.

    Shingles are deduplicated within each slice of a partition before the shuffle to avoid hot keys.
    The bucket count scales with `total_shingles`, the corpus total. Each bucket reports back to each
    slice which sets own the shingles it saw only once. A truncated-hash collision, or a retried task
    that slices differently, can only cause an isolated set to be missed and fall through to the join.
    """
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(total_shingles // SHINGLES_PER_BUCKET, 4 * num_partitions)
    owners_schema = "slice binary, owners binary, roster binary"
    return (
        texts_df.select(sanitize_text("text"))
        .mapInArrow(
            partial(_partition_shingles, shingler=shingler, buckets=buckets),
            f"bucket long, keys binary, {owners_schema}",
        )
        .groupBy("bucket")
        .applyInArrow(_find_unique_shingle_owners, owners_schema)
        .groupBy("slice")
        .applyInArrow(
            lambda slice_table: _select_isolated_digests(slice_table, percent),
            "digest binary",
        )
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], shingler: Shingler, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles, emitting one row per slice and bucket.

    `owners` indexes into `roster`, the slice's set digests and sizes, which is stored in only one row.
    """
    for texts in iter_text_slices(batches):
        sets = {
            xxh3_128_digest(shingles): shingles
            for shingles in shingler.sets_of(texts)
            if len(shingles)
        }
        if not sets:
            continue
        summaries = np.array(
            [(digest, len(hashes)) for digest, hashes in sets.items()], _ROSTER_DTYPE
        )
        hashes = np.concatenate(list(sets.values()))
        order = hashes.argsort()
        run_starts = find_run_starts(hashes[order])
        owners = np.repeat(np.arange(len(sets), dtype=np.uint16), summaries["size"])[
            order[run_starts]
        ]
        owners[np.diff(run_starts, append=len(order)) > 1] = _MULTIPLE_OWNERS
        hashes = hashes[order[run_starts]]

        bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int64)
        bucket_starts = find_run_starts(bucket_ids)
        offsets = np.append(bucket_starts, len(hashes))
        slice_id = xxh3_128_digest(summaries.tobytes())
        summary_payloads = [None] * len(bucket_starts)
        summary_payloads[int.from_bytes(slice_id) % len(bucket_starts)] = (
            summaries.tobytes()
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts],
                "keys": to_binary_array(hashes.astype(np.uint32), offsets),
                "slice": pa.repeat(slice_id, len(bucket_starts)),
                "owners": to_binary_array(owners, offsets),
                "roster": summary_payloads,
            }
        )


def _find_unique_shingle_owners(bucket: pa.Table) -> pa.Table:
    keys, offsets = from_binary_array(bucket["keys"].combine_chunks(), np.uint32)
    owners, _ = from_binary_array(bucket["owners"].combine_chunks(), np.uint16)
    order = keys.argsort()
    run_starts = find_run_starts(keys[order])
    is_unique = np.zeros(len(keys), bool)
    is_unique[order[run_starts[np.diff(run_starts, append=len(keys)) == 1]]] = True
    is_unique &= owners != _MULTIPLE_OWNERS
    unique_shingle_owners = to_binary_array(
        owners[is_unique], lengths_to_offsets(is_unique)[offsets]
    )
    return pa.table(
        {
            "slice": bucket["slice"],
            "owners": unique_shingle_owners,
            "roster": bucket["roster"],
        }
    )


def _select_isolated_digests(slice_table: pa.Table, percent: int) -> pa.Table:
    summaries = np.frombuffer(
        b"".join(slice_table["roster"].drop_null()[:1].to_pylist()), _ROSTER_DTYPE
    )
    owners, _ = from_binary_array(slice_table["owners"].combine_chunks(), np.uint16)
    shared_counts = (
        summaries["size"]
        - np.bincount(owners, minlength=len(summaries))[: len(summaries)]
    )
    digests = summaries["digest"][100 * shared_counts < percent * summaries["size"]]
    return pa.table({"digest": pa.array(digests.tolist(), pa.binary())})
