"""Detect benchmark items in training text, including edited or lightly paraphrased copies.

Every n-gram of an item is a seed. One pass hash-joins the corpus to the seeds and scores the
passage around each hit against its item with Smith-Waterman alignment. Each document's matches
are independent of the other documents.

Spark tokenizes the items, counts their shared n-grams and groups them by seed. The resulting
inverted index is sent to the tasks one block at a time, so documents are never shuffled, and an
item repeated in a third of the corpus is neither a hot key nor too frequent to be detected.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spinmart.llm import alignment, tables
from spinmart.llm.batches import (
    to_list_array,
    from_list_array,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
)
from spinmart.llm.columns import packed, unpack_rows, sanitize_text
from spinmart.llm.words import (
    hash_ngrams,
    hash_words,
    build_translation_table,
    filter_ngrams_within_texts,
)
from spinmart.storage.scratch import Scratch, materialize

LEAKS_TYPE = (
    "array<struct<similarity double, item_id bigint, score int, start int, end int>>"
)
ITEM_BLOCK_CHARS = 8_000_000

_ITEM_WORDS_PER_BATCH = 500_000
_WORD = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}]|[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+",
    regex.VERSION1,
)
_NON_LATIN_1 = r"[^\x00-\x7FÀ-ÖØ-öø-ÿ]"
_PUNCTUATION_SPLITTER = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_TOKEN = regex.compile(r"[^ \t-\r]+")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that determine whether an alignment counts as a match.

    An alignment must reach `min_similarity` times the score of an exact match. That threshold has
    a floor of `min_words` matching words, so shorter items must match exactly, and is capped at
    `enough_words`, so a long excerpt from a long item still matches.

    Seeds are `seed_words` long, so a match must preserve that many consecutive words. Seeds shared
    by more than `template_items` items across the benchmark are boilerplate. They still generate
    candidates, but an alignment whose score comes from a single boilerplate span, such as a
    preamble, must reach `enough_words`.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 20
    seed_words: int = 3
    template_items: int = 50

    def needed_score(self, item_words: int) -> int:
        """Return the minimum score required to match an item of the given length."""
        required_words = min(self.min_similarity * item_words, self.enough_words)
        return ceil(
            alignment.MATCH * max(required_words, min(self.min_words, item_words))
        )

    def needed_lead(self, remaining_words: int) -> int:
        """Return the margin by which a short match must outscore a boilerplate span.

        `remaining_words` is the number of item words outside the span. With many items, some will
        match the next word or two of the text purely by chance.
        """
        return ceil(
            alignment.MATCH
            * min(self.min_similarity * remaining_words, self.seed_words)
        )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
    block_chars: int = ITEM_BLOCK_CHARS,
) -> DataFrame:
    """Add or replace `leaks`: each row's best match per item, sorted by descending similarity.

    `items_df` has an integer `item_id` and a `text` column. Each leak has the alignment `score`,
    its normalized `similarity` from 0 to 1, and the `start` and `end` character offsets of the
    match. Case, punctuation and Unicode normalization form are ignored. Null texts and items
    shorter than a seed never match. Items are deduplicated by text, keeping the smallest id.

    Items are hash-partitioned into blocks of about `block_chars` characters. Each block takes one
    pass, and the rows are materialized between passes. Block size does not affect the result.
    """
    return unpack_rows(
        _search_documents(docs_df, items_df, config, text, block_chars),
        leaks=F.col("leaks"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving the rest unchanged."""
    leaks_df = _search_documents(docs_df, items_df, config, text, ITEM_BLOCK_CHARS)
    return unpack_rows(leaks_df.where(F.size("leaks") == 0))


def _search_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig,
    text: str,
    block_chars: int,
) -> DataFrame:
    df = packed(docs_df, leaks=F.array().cast(LEAKS_TYPE))
    text_col = F.col("input")[text]
    for pass_number, index in enumerate(
        _iter_item_indexes(items_df, config, block_chars)
    ):
        if pass_number:
            df = materialize(df, "leaks")
        leaks = F.concat("leaks", map_texts(text_col, index.search, LEAKS_TYPE))
        df = df.withColumn("leaks", F.sort_array(leaks, asc=False))
    return df


def _iter_item_indexes(
    items_df: DataFrame, config: MatchConfig, block_chars: int
) -> Iterator["_ItemIndex"]:
    with Scratch(items_df.sparkSession, "items") as scratch:
        hashed_df = scratch.save(_hash_items(items_df, config.seed_words)).where(
            F.size("grams") > 0
        )
        num_blocks = ceil((hashed_df.agg(F.sum("chars")).first()[0] or 0) / block_chars)
        if not num_blocks:
            return
        bucketed_df = hashed_df.withColumn("block", F.pmod("hash", F.lit(num_blocks)))
        ngrams_df = bucketed_df.select(
            "block", "item", F.posexplode("grams").alias("at", "gram")
        )
        boilerplate_df = scratch.save(_find_boilerplate_ngrams(ngrams_df, config))
        for block in range(num_blocks):
            in_block = F.col("block") == block
            block_df = bucketed_df.where(in_block).join(boilerplate_df, "item", "left")
            block_items = block_df.select("item", "id", "words", "shared").toArrow()
            if block_items.num_rows:
                seeds_df = (
                    ngrams_df.where(in_block)
                    .groupBy("gram")
                    .agg(F.collect_set("item").alias("of"))
                )
                yield _ItemIndex(block_items, seeds_df.toArrow(), config)


def _hash_items(items_df: DataFrame, n: int) -> DataFrame:
    """Deduplicate items by text, keeping the smallest `id`, and hash their words and n-grams.

    Adds `item` as a surrogate key because ids may not be unique.
    """
    deduped_df = items_df.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("item_id").alias("id")
    )
    return deduped_df.select(
        "id",
        F.monotonically_increasing_id().alias("item"),
        F.xxhash64("text").alias("hash"),
        F.length("text").alias("chars"),
        map_texts("text", _words, "array<bigint>").alias("words"),
        map_texts("text", lambda texts: _hash_ngrams(texts, n), "array<bigint>").alias(
            "grams"
        ),
    )


def _find_boilerplate_ngrams(ngrams_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the positions of boilerplate n-grams as `shared`, for each item that has any."""
    counts_df = ngrams_df.groupBy("gram").agg(F.count_distinct("item").alias("items"))
    frequent_df = counts_df.where(F.col("items") > config.template_items)
    return (
        ngrams_df.join(frequent_df, "gram", "semi")
        .groupBy("item")
        .agg(F.array_agg("at").alias("shared"))
    )


def _words(texts: pa.Array) -> pa.Array:
    """Return each text's word hashes in order."""
    words, offsets = _plain_words(texts)
    return to_list_array(words.view(np.int64), offsets)


def _hash_ngrams(texts: pa.Array, n: int) -> pa.Array:
    """Return each text's n-gram hashes in order."""
    words, offsets = _plain_words(texts)
    ngrams = hash_ngrams(words, n).view(np.int64)
    positions, _ = filter_ngrams_within_texts(np.arange(len(ngrams)), n, offsets)
    return to_list_array(ngrams[positions], positions.searchsorted(offsets))


def _plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize and case-fold texts, then hash their words with `hash_words`.

    A word is a run of letters and digits, or a single Chinese or Japanese character.
    """
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    # Only texts with characters other than ASCII and Latin-1 letters need Unicode normalization.
    needs_unicode = pc.match_substring_regex(texts, _NON_LATIN_1)
    casefolded = [
        " ".join(_WORD.findall(unicodedata.normalize("NFKC", text).casefold()))
        for text in texts.filter(needs_unicode).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        lowercased, needs_unicode, pa.array(casefolded, lowercased.type)
    )
    return hash_words(normalized, _PUNCTUATION_SPLITTER)


def _merge_ranges(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be in ascending order."""
    has_gap = starts[1:] > stops[:-1]
    is_first = np.append(True, has_gap)
    is_last = np.append(has_gap, True)
    return list(zip(starts[is_first].tolist(), stops[is_last].tolist()))


class _ItemIndex:
    """Inverted index from n-grams to the items that contain them, for one block of items."""

    def __init__(self, items: pa.Table, seeds: pa.Table, config: MatchConfig):
        self._ids = items["id"].to_pylist()
        words, self._offsets = from_list_array(items["words"].combine_chunks())
        self._words = words.view(np.uint64)
        item_keys, posting_offsets = from_list_array(seeds["of"].combine_chunks())
        postings = pd.Index(items["item"].to_numpy()).get_indexer(item_keys)
        self._seeds = pd.Index(seeds["gram"].to_numpy())
        self._items_of = to_list_array(postings, posting_offsets)
        self._sensitivity = config
        self._type = to_arrow_type(DataType.fromDDL(LEAKS_TYPE))

        lengths = np.diff(self._offsets)
        self._item_words_of = np.diff(
            lengths_to_offsets(lengths[postings])[posting_offsets]
        )
        self._needed = np.array([config.needed_score(length) for length in lengths])
        self._enough = alignment.MATCH * config.enough_words
        self._mark_boilerplate(items["shared"].to_pylist())

    def _mark_boilerplate(self, shared: list[list[int] | None]) -> None:
        """Record each item's boilerplate spans, its longest span and the margin needed over it."""
        self._stretches = {}
        self._in_longest = np.zeros(len(self._words), bool)
        self._leads = np.zeros(len(shared), np.int64)
        for item, positions in enumerate(shared):
            if positions:
                starts = np.sort(positions)
                self._stretches[item] = _merge_ranges(
                    starts, starts + self._sensitivity.seed_words
                )
                start, stop = max(
                    self._stretches[item], key=lambda span: span[1] - span[0]
                )
                mask = self._in_longest[self._offsets[item] : self._offsets[item + 1]]
                mask[start:stop] = True
                self._leads[item] = self._sensitivity.needed_lead(
                    len(mask) - (stop - start)
                )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks found in each text of a batch."""
        words, offsets = _plain_words(texts)
        leaks = [[] for _ in range(len(texts))]
        for text_id, candidates in groupby(
            self._candidates(words, offsets), itemgetter(0)
        ):
            text_words = words[offsets[text_id] : offsets[text_id + 1]]
            passages: dict[tuple[int, int], list[int]] = {}
            for _, item, positions in candidates:
                for span in self._passages(
                    item, positions - offsets[text_id], len(text_words)
                ):
                    passages.setdefault(span, []).append(item)
            best_matches: dict[int, tuple[int, int, int]] = {}
            for (start, stop), items in sorted(passages.items()):
                for item, score, begin, end in self._copies(
                    text_words[start:stop], items
                ):
                    if score > best_matches.get(item, (0,))[0]:
                        best_matches[item] = (score, start + begin, start + end)
            if best_matches:
                leaks[text_id] = self._described(texts[text_id].as_py(), best_matches)
        return pa.array(leaks, self._type)

    def _candidates(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, item index, seed positions) for each candidate, ordered by text."""
        n = self._sensitivity.seed_words
        seed_ids = self._seeds.get_indexer(hash_ngrams(words, n).view(np.int64))
        positions, text_ids = filter_ngrams_within_texts(
            np.flatnonzero(seed_ids >= 0), n, offsets
        )
        if not len(positions):
            return
        positions = positions[np.lexsort((seed_ids[positions], text_ids))]
        group_starts = find_run_starts(text_ids, seed_ids[positions])
        grouped_positions = to_list_array(
            positions, np.append(group_starts, len(positions))
        )
        text_ids = text_ids[group_starts]
        seeds = seed_ids[positions[group_starts]]
        upper_bound = alignment.ScoreUpperBound(words, offsets)

        # One seed can fan out to many items, so generate text-item pairs a few texts at a time.
        cumulative_words = lengths_to_offsets(self._item_words_of[seeds])[
            text_ids.searchsorted(text_ids)
        ]
        boundaries = find_run_starts(cumulative_words // _ITEM_WORDS_PER_BATCH)[1:]
        for batch in np.split(np.arange(len(seeds)), boundaries):
            items, posting_offsets = from_list_array(self._items_of.take(seeds[batch]))
            hits = np.repeat(batch, np.diff(posting_offsets))
            order = np.lexsort((items, text_ids[hits]))
            hits, items = hits[order], items[order]
            starts = find_run_starts(text_ids[hits], items)
            stops = np.append(starts[1:], len(hits))
            is_candidate = self._may_be_copied(
                upper_bound, items[starts], text_ids[hits[starts]]
            )
            for start, stop in zip(starts[is_candidate], stops[is_candidate]):
                hit_positions = (
                    grouped_positions.take(hits[start:stop]).flatten().to_numpy()
                )
                yield int(text_ids[hits[start]]), int(items[start]), np.sort(
                    hit_positions
                )

    def _may_be_copied(
        self,
        upper_bound: alignment.ScoreUpperBound,
        items: np.ndarray,
        texts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask over item-text pairs that is False only where a match is impossible."""
        lengths = self._offsets[items + 1] - self._offsets[items]
        offsets = lengths_to_offsets(lengths)
        indices = np.arange(offsets[-1]) + np.repeat(
            self._offsets[items] - offsets[:-1], lengths
        )
        gains = upper_bound.gains(self._words[indices], offsets, texts)
        in_longest = self._in_longest[indices]
        max_scores = alignment.max_subarray_sums(gains, offsets)
        # An alignment that starts immediately after the boilerplate incurs no gap penalty.
        gains[np.roll(in_longest, 1) & (gains > 0)] = alignment.MATCH
        gains[in_longest] = 0
        may_meet_margin = (
            alignment.max_subarray_sums(gains, offsets) >= self._leads[items]
        )
        return (max_scores >= self._needed[items]) & (
            may_meet_margin | (max_scores >= self._enough)
        )

    def _passages(
        self, item: int, at: np.ndarray, text_length: int
    ) -> list[tuple[int, int]]:
        """Return the word ranges around an item's seed hits, merging any that overlap."""
        length = int(self._offsets[item + 1] - self._offsets[item])
        # No alignment with a positive score is longer than this.
        max_span = (1 - alignment.MATCH // alignment.GAP) * length
        # Round outward to a grid so similar items get the same passage and share cached alignments.
        grid = 1 << length.bit_length()
        starts = (at - max_span) // grid * grid
        stops = ((at + max_span) // grid + 1) * grid
        return _merge_ranges(np.maximum(starts, 0), np.minimum(stops, text_length))

    def _copies(
        self, passage: np.ndarray, items: list[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield the item, score and word range of matches in a passage, including each item's best."""
        passage_words = set(passage.tolist())
        shared_cache = {}
        for item in items:
            item_words = self._words[self._offsets[item] : self._offsets[item + 1]]
            min_score = self._needed[item]
            if (
                alignment.MATCH
                * sum(word in passage_words for word in item_words.tolist())
                < min_score
            ):
                continue
            stack = [(0, passage, shared_cache)]
            while stack:
                offset, segment, cache = stack.pop()
                score, item_end, end = alignment.find_alignment_end(
                    item_words, segment, cache
                )
                if score < min_score:
                    continue
                begin = alignment.find_alignment_start(
                    item_words, segment, item_end, end, cache
                )
                if self._is_boilerplate(item, item_words, segment[begin:end], score):
                    # Boilerplate can outscore a nearby true match, so search both sides of it.
                    stack += [
                        (offset + end, segment[end:], {}),
                        (offset, segment[:begin], {}),
                    ]
                else:
                    yield item, score, offset + begin, offset + end

    def _is_boilerplate(
        self, item: int, item_words: np.ndarray, matched_words: np.ndarray, score: int
    ) -> bool:
        """Return whether an alignment is short and its score comes from one boilerplate span."""
        return score < self._enough and any(
            score
            - alignment.find_alignment_end(item_words[start:stop], matched_words)[0]
            < self._sensitivity.needed_lead(len(item_words) - (stop - start))
            for start, stop in self._stretches.get(item, ())
        )

    def _described(
        self, text: str, matches: dict[int, tuple[int, int, int]]
    ) -> list[tuple]:
        tokens = list(_TOKEN.finditer(text))
        _, word_offsets = _plain_words(pa.array([token[0] for token in tokens]))
        leaks = []
        for item, (score, start, stop) in matches.items():
            first, last = word_offsets.searchsorted([start, stop - 1], "right") - 1
            max_score = alignment.MATCH * (
                self._offsets[item + 1] - self._offsets[item]
            )
            span = (tokens[first].start(), tokens[last].end())
            leaks.append((score / max_score, self._ids[item], score, *span))
        return leaks


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count, best match and all `leaks`."""
    docs_df = tables.documents(spark, data_dir).select("doc_id", "text")
    best_match = F.get("leaks", 0)
    return find_leaks(docs_df, tables.benchmark(spark, data_dir)).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(best_match.similarity, F.lit(0.0)).alias("similarity"),
        best_match.item_id.alias("item_id"),
        best_match.start.alias("start_char"),
        best_match.end.alias("end_char"),
        "leaks",
    )
