"""A byte-level BPE vocabulary, and pre-tokenization of text into the pieces that merges apply to."""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from spinmart.llm.batches import to_binary_array, from_binary_array

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A BPE vocabulary: `spellings` holds each token's bytes, `merges` (left, right, merged) IDs by rank."""

    spellings: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[str, int]
    character_classes: np.ndarray


def default_vocabulary() -> Vocabulary:
    """The vocabulary `byte_bpe_50k.json` in the folder that `TOKENIZER_DIR` names."""
    return read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@cache
def read_vocabulary(path: str) -> Vocabulary:
    """Read a local file in the `tokenizers` JSON format. Executors do not need a copy of the file.

    Raises `ValueError` for anything but plain byte-level BPE, rather than tokenizing incorrectly.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = config["model"]["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    byte_decoder = {
        character: byte for byte, character in enumerate(_bytes_to_unicode())
    }
    bytes_by_id = {
        token_id: bytes(map(byte_decoder.get, token)) for token, token_id in ids.items()
    }
    bytes_by_id |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    token_bytes = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
    ]

    pairs = (
        p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
    )
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    ranks = np.arange(len(merges))
    rank_by_id = np.full(len(token_bytes), -1)
    rank_by_id[merges[:, 2]] = ranks
    if (rank_by_id[merges[:, :2]].T >= ranks).any() or (
        rank_by_id[merges[:, 2]] != ranks
    ).any():
        raise ValueError(
            f"{path} has a token that is made twice, or merged before it is made"
        )

    byte_ids = np.array([ids[character] for character in byte_decoder], np.int32)
    return Vocabulary(
        token_bytes, byte_ids, merges, special_tokens, _character_classes()
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in options)
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in the file: itself if visible, else a letter from U+0100 up."""
    fallback_code_points = iter(range(256, 512))
    visible = {byte for byte in range(256) if chr(byte).isprintable()} - {ord(" ")}
    return [
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    ]


@cache
def _character_classes() -> np.ndarray:
    """Classify each code point using the `tokenizers` Unicode tables, which are newer than Python's."""
    all_characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            all_characters
        )
        classes[_code_points(members)] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class ConcatenatedTexts:
    """A batch of concatenated texts. Positions are character offsets; `byte_at` maps them to bytes."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        self.bytes, byte_offsets = from_binary_array(texts, np.uint8)
        self.byte_at = np.flatnonzero(np.append(self.bytes & 0xC0 != 0x80, True))
        self.bounds = np.searchsorted(self.byte_at, byte_offsets)
        joined_text = str(self.bytes, "utf-8")
        self.characters = _code_points(joined_text)
        self.classes = vocabulary.character_classes[self.characters]
        self.specials = self._find_specials(joined_text, vocabulary.specials)

    def _find_specials(
        self, joined_text: str, ids: dict[str, int]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, ID) for each special token that occurs within a text."""
        present = sorted(
            (token for token in ids if token in joined_text), key=len, reverse=True
        )
        if not present:
            return []
        pattern = re.compile("|".join(map(re.escape, present)))
        spans = zip(self.bounds, self.bounds[1:])
        return [
            (*m.span(), ids[m[0]])
            for span in spans
            for m in pattern.finditer(joined_text, *span)
        ]

    def cuts(self, breaks: list[int]) -> np.ndarray:
        """Return a boundary mask that is True at the start of each piece and at the end of the batch.

        A piece (pre-token) is one of `CONTRACTIONS`, or a run of one character class with an optional
        leading space. A whitespace run excludes its last character if anything follows it. No piece
        crosses a text boundary or a position in `breaks`.
        """
        is_break = np.zeros(len(self.characters) + 1, bool)
        is_break[self.bounds] = is_break[breaks] = True
        is_boundary = is_break.copy()
        is_boundary[1:-1] |= self.classes[1:] != self.classes[:-1]

        is_space = self.classes == SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_break[1:-1])
        is_boundary[last_spaces] = True
        is_boundary[last_spaces[self.characters[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((self.characters == ord("'")) & is_boundary[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_break[matches + offset]]
                matches = matches[self.characters[matches + offset] == ord(letter)]
            is_boundary[matches + 1] = False
            is_boundary[matches + len(contraction)] = True
        return is_boundary

    def pieces(self, starts: np.ndarray) -> pa.DictionaryArray:
        """Return the bytes between consecutive positions as a dictionary-encoded array."""
        return to_binary_array(self.bytes, self.byte_at[starts]).dictionary_encode()
