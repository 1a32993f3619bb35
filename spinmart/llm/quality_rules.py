"""Filter out low-quality text using thresholds compiled into one projection of built-in functions.

The defaults follow the filters of Rae et al., "Scaling Language Models" (2021), relaxed so that
short prose passes. There is no shuffle, and no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import tables
from spinmart.llm.columns import bind
from spinmart.llm.text_statistics import statistic, text_counts


class Threshold(NamedTuple):
    """A statistic's allowed range (inclusive), applied to texts of at least `from_words` words."""

    statistic: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0


BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_THRESHOLDS = (
    Threshold("n_words", low=10),
    Threshold("repeat_word_ratio", high=0.2),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", low=2, high=15),
    Threshold("symbols_per_word", high=0.2),
    Threshold("exclamations_per_word", high=0.5),
    Threshold("non_letter_ratio", high=0.5),
    Threshold("capital_ratio", high=0.5),
    Threshold("stop_word_ratio", low=0.02, from_words=50),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9, from_words=50),
    Threshold("ellipsis_line_ratio", high=0.5, from_words=50),
)

BASE_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), placed AS (
    SELECT row_no, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts
), windows AS (
    SELECT row_no, start, string_agg(word, ' ') OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeated AS (
    SELECT row_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""


def evaluate_quality(
    text: Column | str, thresholds: Sequence[Threshold] = THRESHOLDS
) -> Column:
    """Return a struct of the text's `counts` and its `failed` statistics, in `thresholds` order.

    Null is treated as empty text, which fails any lower bound above 0.
    """

    def check_thresholds(counts: Column) -> Column:
        failures = [
            F.when(
                (counts.n_words >= rule.from_words)
                & ~statistic(counts, rule.statistic).between(rule.low, rule.high),
                rule.statistic,
            )
            for rule in thresholds
        ]
        failed = F.array_compact(F.array(*failures).cast("array<string>"))
        return F.struct(counts.alias("counts"), failed.alias("failed"))

    required_stats = [*BASE_COUNTS, *(rule.statistic for rule in thresholds)]
    return bind(text_counts(text, required_stats), check_thresholds)


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that meet every threshold, unchanged. Rows are evaluated independently."""
    return docs.filter(F.size(evaluate_quality(text_col, thresholds).failed) == 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, its failed rules and whether it passes the filter."""
    evaluated = tables.documents(spark, data_dir).select(
        "doc_id", evaluate_quality("text").alias("verdict")
    )
    base_rule_names = F.lit([rule.statistic for rule in BASE_THRESHOLDS])
    return evaluated.select(
        "doc_id",
        *(f"verdict.counts.{name}" for name in BASE_COUNTS),
        F.arrays_overlap("verdict.failed", base_rule_names).alias("base_failed"),
        (F.size("verdict.failed") == 0).alias("kept"),
        F.array_join("verdict.failed", ",").alias("failed_rules"),
    )
