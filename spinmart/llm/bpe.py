"""Byte-level BPE encoding and decoding, with the same results as the `tokenizers` library.

Encoding is vectorized across words. For each slice of a partition, an index maps every mergeable
pair to all of its positions in the distinct pieces. Merges are applied in ascending rank order,
each to all of its positions at once, and only the pairs adjacent to a merge are reindexed.
"""

import hashlib
import heapq
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import tables
from spinmart.llm.batches import (
    to_list_array,
    from_binary_array,
    from_list_array,
    map_slices,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
)
from spinmart.llm.columns import packed, unpack_rows
from spinmart.llm.vocabulary import ConcatenatedTexts, Vocabulary, default_vocabulary

# Sentinel that separates pieces and replaces the right symbol of a merged pair.
_GAP = -1


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, recognizing special tokens. Null and '' encode to []."""
    return map_texts(
        text, partial(encode_texts, merges=MergeRanks(vocabulary)), "array<int>"
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, returning '' for a null array.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return map_slices(
        ids, partial(_decode_lists, spellings=_build_token_bytes(vocabulary)), "string"
    )


def with_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add or replace `token_ids`, `n_tokens` and `restores_text` (whether the text round-trips).

    Unlike chaining `encode` and `decode`, this needs only one Python worker per task.
    """
    round_trip = partial(
        _round_trip,
        merges=MergeRanks(vocabulary),
        spellings=_build_token_bytes(vocabulary),
    )
    tokens = map_texts(
        text, round_trip, "struct<ids array<int>, restores_text boolean>"
    )
    return unpack_rows(
        packed(docs_df, tokens=tokens),
        token_ids=F.col("tokens.ids"),
        n_tokens=F.size("tokens.ids").cast("bigint"),
        restores_text=F.col("tokens.restores_text"),
    )


class MergeRanks:
    """Vectorized lookup of merge ranks for pairs of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        keys = self._keys(*vocabulary.merges.T[:2])
        self._ranks = np.argsort(keys)
        self._sorted_keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    @staticmethod
    def _keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) << 32 | right_ids

    def find(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the ranks of those pairs."""
        keys = self._keys(left_ids, right_ids)
        indices = self._sorted_keys.searchsorted(keys)
        found = self._sorted_keys[indices] == keys
        return found, self._ranks[indices[found]]


class _PairIndex:
    """Linked list of symbols with an index from merge rank to candidate pair positions."""

    def __init__(self, symbols: np.ndarray, merges: MergeRanks):
        self.symbols = symbols
        self._merges = merges
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols) - 1)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.arange(len(symbols) - 1))

    def merge_all(self) -> None:
        """Apply pending merges, lowest rank first, until none remain."""
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._merges.vocabulary.merges[rank]
            pos = np.concatenate(self._positions.pop(rank))
            # Entries are not removed when a neighbour merges, so filter out stale ones.
            pos = pos[
                (self.symbols[pos] == left) & (self.symbols[self._next[pos]] == right)
            ]
            if left == right:
                pos = self._without_overlaps(np.unique(pos))
            right_pos = self._next[pos]
            next_pos = self._next[right_pos]
            self.symbols[pos], self.symbols[right_pos] = merged, _GAP
            self._next[pos], self._previous[next_pos] = next_pos, pos
            self._file(np.concatenate([self._previous[pos], pos]))

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting with the leftmost."""
        indices = np.arange(len(pos))
        overlaps_previous = np.roll(self._next[pos], 1) == pos
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return pos[(indices - run_start) % 2 == 0]

    def _file(self, pos: np.ndarray) -> None:
        can_merge, ranks = self._merges.find(
            self.symbols[pos], self.symbols[self._next[pos]]
        )
        order = ranks.argsort()
        pos, ranks = pos[can_merge][order], ranks[order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(pos[start:stop])


def _encode_pieces(pieces: pa.Array, merges: MergeRanks) -> pa.ListArray:
    data, offsets = from_binary_array(pieces, np.uint8)
    index = _PairIndex(
        np.insert(merges.vocabulary.byte_ids[data], offsets, _GAP), merges
    )
    index.merge_all()
    is_token = index.symbols != _GAP
    return to_list_array(
        index.symbols[is_token],
        lengths_to_offsets(is_token)[offsets + np.arange(len(offsets))],
    )


def encode_texts(texts: pa.Array, merges: MergeRanks) -> pa.ListArray:
    """Encode a batch of texts as token ids using a single shared pair index."""
    joined = ConcatenatedTexts(texts, merges.vocabulary)
    is_boundary = joined.cuts(
        [pos for start, end, _ in joined.specials for pos in (start, end)]
    )
    for start, end, _ in joined.specials:
        is_boundary[start + 1 : end] = False
    starts = np.flatnonzero(is_boundary)
    pieces = joined.pieces(starts)

    ordinary_ids = _encode_pieces(pieces.dictionary, merges)
    special_ids = pa.array(
        [[token] for _, _, token in joined.specials], ordinary_ids.type
    )
    indices = pieces.indices.to_numpy().copy()
    special_pieces = starts.searchsorted([start for start, _, _ in joined.specials])
    indices[special_pieces] = len(ordinary_ids) + np.arange(len(special_ids))
    ids, offsets = from_list_array(
        pa.concat_arrays([ordinary_ids, special_ids]).take(indices)
    )
    return to_list_array(ids, offsets[starts.searchsorted(joined.bounds)])


def _build_token_bytes(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup from token id to bytes, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.spellings, b""], pa.large_binary())


def _decode_lists(lists: pa.ListArray, spellings: pa.Array) -> pa.Array:
    ids, offsets = from_list_array(lists)
    unknown_id = len(spellings) - 1
    lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
        np.int32
    )
    data, token_offsets = from_binary_array(spellings.take(lookup_ids), np.uint8)
    parts = np.split(data, token_offsets[offsets[1:-1]])
    return pa.array([str(part, "utf-8", "replace") for part in parts], pa.string())


def _round_trip(texts: pa.Array, merges: MergeRanks, spellings: pa.Array) -> pa.Array:
    ids = encode_texts(texts, merges)
    restores_text = pc.equal(_decode_lists(ids, spellings), texts)
    return pa.StructArray.from_arrays([ids, restores_text], ["ids", "restores_text"])


def _hash_token_ids(lists: pa.ListArray) -> pa.Array:
    ids, offsets = from_list_array(lists)
    parts = np.split(ids.astype("<u4"), offsets[1:-1])
    return pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the ids and decoded text.

    The ids are hashed as little-endian unsigned 32-bit integers.
    """
    vocabulary = default_vocabulary()
    docs_df = tables.documents(spark, data_dir)
    return docs_df.select("doc_id", encode("text", vocabulary).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        map_slices(F.col("ids"), _hash_token_ids, "string").alias("ids_sha256"),
        F.sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
