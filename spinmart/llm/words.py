"""Vectorized 64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from spinmart.llm.batches import lengths_to_offsets

# Words up to this length are hashed in vectorized 8-byte chunks; the rare longer ones individually.
_SHORT_WORD_BYTES = 32

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def build_translation_table(separators: bytes) -> bytes:
    """Build a table for `hash_words` that maps the ASCII `separators` to spaces and lowercases A-Z."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the offsets at which each text starts."""
    parts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = b" ".join([b"", *parts, b" " * 8]).translate(translation_table)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def read_chunks(word_indices: slice | np.ndarray, offset: int) -> np.ndarray:
        masks = _LOW_BYTE_MASKS.take(lengths[word_indices] - offset, mode="clip")
        return uint64_view[starts[word_indices] + offset] & masks

    hashes = _mix_bits(
        _mix_bits(lengths.astype(np.uint64)) ^ read_chunks(slice(None), 0)
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[remaining] = _mix_bits(
            hashes[remaining] ^ read_chunks(remaining, offset)
        )
        remaining = remaining[lengths[remaining] > offset + 8]
    for index in remaining:
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, starts.searchsorted(
        lengths_to_offsets([len(part) + 1 for part in parts])
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of `n` consecutive words."""
    ngram_hashes = np.full(max(len(word_hashes) - n + 1, 0), n, np.uint64)
    for offset in range(n):
        ngram_hashes *= _HASH_MULTIPLIERS[0]
        ngram_hashes ^= word_hashes[offset : offset + len(ngram_hashes)]
    return _mix_bits(ngram_hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values ^= values >> 30
        values *= multiplier
    values ^= values >> 31
    return values


def filter_ngrams_within_texts(
    positions: np.ndarray, n: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose n-gram does not cross a text boundary, and their text indices."""
    text_indices = offsets.searchsorted(positions, "right") - 1
    is_within_text = positions + n <= offsets[text_indices + 1]
    return positions[is_within_text], text_indices[is_within_text]
