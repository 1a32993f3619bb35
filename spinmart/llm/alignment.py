"""Smith-Waterman local alignment of two word sequences, in linear memory."""

from itertools import pairwise

import numpy as np
import pandas as pd

from spinmart.llm.words import hash_ngrams

MATCH, MISMATCH, GAP = 2, -1, -1

_STEP_WORDS = 8
_MAX_CACHE_BYTES = 16 * 1024**2


def find_alignment_end(
    item: np.ndarray, passage: np.ndarray, cache: dict | None = None
) -> tuple[int, int, int]:
    """Return the best local alignment score and its exclusive end offsets in `item` and `passage`.

    Ties resolve to the earliest end. Calls for the same passage can share a `cache` so that text
    common to several items is aligned only once. Items are split with content-defined chunking,
    so common text has the same chunk boundaries in every item.
    """
    cache = {} if cache is None else cache
    row = np.zeros(len(passage) + 1, np.int64).tobytes()
    best = (0, 0, 0)
    boundaries = np.flatnonzero(item[:-1] % _STEP_WORDS == 0) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(item)]):
        cache_key = (row, item[start:stop].tobytes())
        if cache_key not in cache:
            if len(cache) * len(row) > _MAX_CACHE_BYTES:
                cache.clear()
            cache[cache_key] = _advance_scores(row, item[start:stop], passage)
        row, (score, chunk_end, passage_end) = cache[cache_key]
        if score > best[0]:
            best = (score, start + chunk_end, passage_end)
    return best


def _advance_scores(
    scores: bytes, words: np.ndarray, passage: np.ndarray
) -> tuple[bytes, tuple]:
    """Return the score row after a chunk of item words, and the chunk's best score and ends."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.frombuffer(scores, np.int64).copy()
    best = (0, 0, 0)
    for chunk_end, word in enumerate(words, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, all gaps along a row reduce to one cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), chunk_end, passage_end)
    return row.tobytes(), best


def find_alignment_start(
    item: np.ndarray,
    passage: np.ndarray,
    item_end: int,
    passage_end: int,
    cache: dict | None = None,
) -> int:
    """Return the start offset in `passage` of the alignment found by `find_alignment_end`.

    As in `find_alignment_end`, calls for the same passage can share a `cache`.
    """
    cache = {} if cache is None else cache
    if cache.get("end") != passage_end:
        cache.update(end=passage_end, backwards={})
    _, _, length = find_alignment_end(
        item[:item_end][::-1], passage[:passage_end][::-1], cache["backwards"]
    )
    return passage_end - length


class ScoreUpperBound:
    """Per-text unigram and bigram index that gives an upper bound on an item's alignment score."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        tagged = _tag_with_text_index(words, offsets, np.arange(len(offsets) - 1))
        self._words = pd.Index(pd.unique(tagged))
        self._pairs = pd.Index(pd.unique(hash_ngrams(tagged, 2)))

    def gains(
        self, words: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Return per-word gains whose `max_subarray_sums` bound each item's score in its text."""
        tagged = _tag_with_text_index(words, offsets, text_ids)
        is_present = self._words.get_indexer(tagged) >= 0
        # Two words that occur in the text, but never as a bigram, cost at least one gap.
        needs_gap = is_present & np.roll(is_present, 1)
        needs_gap[offsets[:-1]] = False
        needs_gap[1:] &= self._pairs.get_indexer(hash_ngrams(tagged, 2)) < 0
        return np.where(is_present, MATCH + GAP * needs_gap, max(MISMATCH, GAP))


def _tag_with_text_index(
    words: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    return words + np.repeat(text_ids.astype(np.uint64), np.diff(offsets))


def max_subarray_sums(gains: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum subarray sum of each segment of `gains`. Segments must be non-empty."""
    # Shift each segment below all earlier ones so the cumulative minimum resets at its start.
    shifts = np.repeat(
        np.arange(len(offsets) - 1) * np.abs(gains).sum(), np.diff(offsets)
    )
    sums = np.cumsum(gains) - shifts
    return np.maximum.reduceat(
        sums - np.minimum.accumulate(sums - gains), offsets[:-1]
    ).clip(0)
