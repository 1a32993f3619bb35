"""Text statistics (counts and ratios) implemented as built-in column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Lines are split on line feeds, and those without a word are ignored. Null is treated as an
empty string, whose counts and ratios are all 0.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinmart.llm.columns import bind, sanitize_text

REPEAT_NGRAM_SIZE = 5

# The most frequent function words of each supported language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from have not or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au avec pas",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "pauses_per_word": ("n_pauses", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "ended_line_ratio": ("n_ended_lines", "n_lines"),
}
STATISTICS = ("n_words", "n_lines", *RATIOS)

# None of these match lowercase a-z or whitespace, so those can be stripped before counting.
_CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_exclamations": "!",
    "n_pauses": "[.,;:?]",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}
_BULLET_PATTERN = r"\A\s*+[-*•‣◦▪]\s"
_LINE_END_PATTERNS = {
    "n_ellipsis_lines": r"(?:\.\.\.|…)\z",
    "n_ended_lines": r"""[.!?"”»。]\z""",
}
_WHITE_SPACE = " \t\n\v\f\r"


def text_counts(text: Column | str, names: Iterable[str] = STATISTICS) -> Column:
    """Return a struct of the counts needed for the named statistics, computed over the whole text."""
    required_counts = dict.fromkeys(
        count for name in names for count in RATIOS.get(name, [name])
    )

    def split_text(text: Column) -> Column:
        normalized = reduce(
            lambda acc, c: F.replace(acc, F.lit(c), F.lit(" ")), _WHITE_SPACE[1:], text
        )
        return F.struct(
            F.array_remove(F.split(normalized, " "), "").alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias(
                "lines"
            ),
            F.regexp_replace(text, "[a-z ]++", "").alias("others"),
        )

    def select_counts(parts: Column) -> Column:
        counts = _build_count_columns(parts.words, parts.lines, parts.others)
        if unknown := required_counts.keys() - counts.keys():
            raise ValueError(
                f"unknown statistics {unknown}; there are {', '.join(STATISTICS)}"
            )
        return F.struct(
            *(counts[name].cast("bigint").alias(name) for name in required_counts)
        )

    return bind(bind(sanitize_text(text), split_text), select_counts)


def statistic(counts: Column, name: str) -> Column:
    """Return the named count or ratio from a `text_counts` struct."""
    if name not in RATIOS:
        return counts[name].cast("double")
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _build_count_columns(
    words: Column, lines: Column, other_chars: Column
) -> dict[str, Column]:
    def count_lines_ending_with(pattern: str) -> Column:
        def ends_with_pattern(line: Column) -> Column:
            return F.right(F.rtrim(line, F.lit(_WHITE_SPACE)), F.lit(3)).rlike(pattern)

        return F.size(F.filter(lines, ends_with_pattern))

    stop_words = set(" ".join(STOP_WORDS.values()).split())
    stop_word_variants = sorted(stop_words | {word.capitalize() for word in stop_words})
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
        ),
        **{
            name: count_lines_ending_with(pattern)
            for name, pattern in _LINE_END_PATTERNS.items()
        },
        **{
            name: F.regexp_count(other_chars, F.lit(pattern))
            for name, pattern in _CHARACTER_PATTERNS.items()
        },
    }


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Each n-gram is packed into one integer (hash in the high bits, position in the low bits), so one
    sort makes duplicates adjacent. Adjacent n-grams with equal hashes are then compared word by word.
    """
    num_ngrams = F.greatest(F.size(words) - (REPEAT_NGRAM_SIZE - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, offset + 1, num_ngrams) for offset in range(REPEAT_NGRAM_SIZE))
    )
    position_mask = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(num_ngrams)))
        - 1
    )
    starts = bind(
        position_mask,
        lambda mask: bind(ngrams, lambda arr: _find_repeated_ngram_starts(arr, mask)),
    )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_NGRAM_SIZE))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda total, n: total + n
        )

    return bind(starts, count_covered_words)


def _find_repeated_ngram_starts(ngrams: Column, position_mask: Column) -> Column:
    """Return the sorted start positions of n-grams that occur more than once."""

    def sort_key(ngram: Column, index: Column) -> Column:
        return F.xxhash64(ngram).bitwiseOR(position_mask) - index

    def find_duplicates(keys: Column) -> Column:
        def matches_next_hash(index: Column) -> Column:
            differing_bits = keys[index].bitwiseXOR(F.get(keys, index + 1))
            return differing_bits.bitwiseOR(position_mask) == position_mask

        def unpack_positions(index: Column) -> Column:
            positions = (
                F.bitwise_not(keys[index + offset]).bitwiseAND(position_mask)
                for offset in (0, 1)
            )
            return F.array(*positions).cast("array<int>")

        pairs = F.transform(
            F.filter(F.sequence(F.lit(0), F.size(keys) - 1), matches_next_hash),
            unpack_positions,
        )
        duplicate_pairs = F.filter(
            pairs, lambda pair: ngrams[pair[0]] == ngrams[pair[1]]
        )
        return F.sort_array(F.flatten(duplicate_pairs))

    starts = bind(F.sort_array(F.transform(ngrams, sort_key)), find_duplicates)
    return F.when(F.size(ngrams) > 1, starts).otherwise(F.array())
