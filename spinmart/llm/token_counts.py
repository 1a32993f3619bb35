"""Compute the exact token count of every prefix of a text using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So of the tokens that
end at a position, only one can follow the last token of the preceding prefix, and the count there is
that prefix's count plus one. Stored counts allow budget checks and truncation without re-encoding.
"""

from array import array
from itertools import filterfalse
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import tables
from spinmart.llm.batches import (
    to_list_array,
    from_binary_array,
    from_list_array,
    map_texts,
    lengths_to_offsets,
)
from spinmart.llm.columns import sanitize_text
from spinmart.llm.vocabulary import (
    LETTER,
    SPACE,
    ConcatenatedTexts,
    Vocabulary,
    default_vocabulary,
)

CONTEXT_TOKENS = 1024

# A task clears its piece cache or token-pair cache once it exceeds this many entries.
_MAX_CACHE_ENTRIES = 500_000
# Maximum length of the common prefix checked between consecutive pieces.
_SHARED_BYTES = 32


def prefix_token_counts(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return an array whose element k is the token count of the first k characters, encoded alone.

    The array starts with 0, and is just [0] for null and ''. Counts are not monotonic, since a
    whole word often takes fewer tokens than its prefix. A special token counts as one.
    """
    return map_texts(text, PrefixTokenCounter(vocabulary).count_texts, "array<int>")


def token_count(counts: Column | str) -> Column:
    """Return a text's total token count from its `prefix_token_counts`."""
    return F.element_at(counts, -1).cast("bigint")


def longest_prefix_length(counts: Column | str, max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix within `max_tokens`; null if not even '' fits."""
    within_limit = F.transform(counts, lambda count: count <= max_tokens)
    return F.size(counts) - F.nullifzero(
        F.array_position(F.reverse(within_limit), True)
    )


def truncate(
    text: Column | str, counts: Column | str, max_tokens: Column | int
) -> Column:
    """Truncate the text to its longest prefix of at most `max_tokens` tokens."""
    return F.left(
        sanitize_text(text), longest_prefix_length(counts, max_tokens).cast("int")
    )


class PrefixTokenCounter:
    """Computes token count deltas once per distinct piece (pre-token) and accumulates them per text."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = [(-1, -1, -1)] * len(vocabulary.spellings)
        reachable = set(vocabulary.byte_ids.tolist())
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                reachable.add(merged)
            self._ranks[left, right] = rank
            self._origins[merged] = (rank, left, right)
        self._tokens = {vocabulary.spellings[token]: token for token in reachable}
        self._neighbours: dict[int, bool] = {}
        self._solved: dict[bytes, bytes] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether a token pair is the encoding of its own bytes, undoing merges latest first."""
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def _solve(self, pieces: list[bytes]) -> None:
        """Compute and cache each piece's per-byte token count deltas as 16-bit integers.

        Pieces are sorted so that each reuses the previous piece's DP table for their common prefix.
        """
        get_token = self._tokens.get
        pair_cache = self._neighbours
        last_tokens = [-1]
        counts = [0]
        deltas = array("h")
        prefix = b""
        for piece in sorted(pieces):
            while not piece.startswith(prefix):
                prefix = prefix[:-1]
            num_reused = len(prefix) + 1
            del last_tokens[num_reused:], counts[num_reused:], deltas[num_reused - 1 :]
            for end in range(num_reused, len(piece) + 1):
                for start in range(end - 1, -1, -1):
                    token = get_token(piece[start:end])
                    if token is not None and start:
                        is_valid = pair_cache.get(
                            pair_key := last_tokens[start] << 32 | token
                        )
                        if is_valid is None:
                            is_valid = pair_cache[pair_key] = self._stay_apart(
                                last_tokens[start], token
                            )
                        if is_valid:
                            break
                last_tokens.append(token)
                counts.append(counts[start] + 1)
                deltas.append(counts[-1] - counts[-2])
            self._solved[piece], prefix = deltas.tobytes(), piece[:_SHARED_BYTES]

    def _changes(self, pieces: pa.DictionaryArray) -> pa.ListArray:
        for cache in (self._solved, self._neighbours):
            if len(cache) > _MAX_CACHE_ENTRIES:
                cache.clear()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._solve(list(filterfalse(self._solved.__contains__, distinct_pieces)))
        deltas = pa.array(list(map(self._solved.get, distinct_pieces)), pa.binary())
        return to_list_array(*from_binary_array(deltas, np.int16)).take(pieces.indices)

    def count_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the `prefix_token_counts` of each text in a batch."""
        batch = ConcatenatedTexts(texts, self._vocabulary)
        # A special token is treated as ordinary text until its last character.
        starts = np.flatnonzero(batch.cuts([end for _, end, _ in batch.specials]))
        byte_deltas, _ = from_list_array(self._changes(batch.pieces(starts)))
        totals = lengths_to_offsets(byte_deltas)[batch.byte_at]
        self._mend_cut_pieces(batch, starts, totals)

        deltas = np.diff(totals).astype(np.int32)
        for start, end, _ in batch.specials:
            deltas[end - 1] += 1 - deltas[start:end].sum()
        # Prepend a delta to each text that resets the cumulative sum to 0.
        start_totals = lengths_to_offsets(deltas)[batch.bounds[:-1]]
        deltas = np.insert(deltas, batch.bounds[:-1], -np.diff(start_totals, prepend=0))
        return to_list_array(
            deltas.cumsum(dtype=np.int32), batch.bounds + np.arange(len(texts) + 1)
        )

    def _mend_cut_pieces(
        self, batch: ConcatenatedTexts, starts: np.ndarray, totals: np.ndarray
    ) -> None:
        """Correct `totals` for the two kinds of prefix that pre-tokenize differently from the full text."""
        # A contraction truncated after its first letter splits into an apostrophe and a letter.
        contractions = starts[:-1][np.diff(starts) == 3]
        contractions = contractions[
            (batch.characters[contractions] == ord("'"))
            & (batch.classes[contractions + 1] == LETTER)
        ]
        totals[contractions + 2] = totals[contractions] + 2

        # A whitespace run at the end of a prefix keeps its last character.
        is_space = batch.classes[starts[1:-1]] == SPACE
        run_starts = starts[:-2][is_space]
        last_spaces = starts[1:-1][is_space]
        is_split = batch.classes[last_spaces - 1] == SPACE
        is_split[is_split] = ~np.isin(last_spaces[is_split], batch.bounds)
        run_starts = run_starts[is_split]
        run_ends = last_spaces[is_split] + 1
        spans = zip(batch.byte_at[run_starts], batch.byte_at[run_ends])
        full_runs = pa.array(
            [batch.bytes[start:end].tobytes() for start, end in spans], pa.binary()
        )
        deltas, offsets = from_list_array(self._changes(full_runs.dictionary_encode()))
        totals[run_ends] = totals[run_starts] + np.diff(
            lengths_to_offsets(deltas)[offsets]
        )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in `CONTEXT_TOKENS`."""
    counts_df = tables.documents(spark, data_dir).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        prefix_token_counts("text", default_vocabulary()).alias("counts"),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        token_count("counts").alias("n_tokens"),
        (token_count("counts") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_length("counts", CONTEXT_TOKENS).alias("chars_within_limit"),
    )
