"""Detect near-duplicate documents by the exact Jaccard similarity of their word shingles.

Text is tokenized on ASCII whitespace, and only A-Z are lowercased. Two documents match if the
Jaccard similarity of their shingle sets is at least `percent`. A text shorter than the shingle size
forms a single shingle. Null or blank text has an empty set and never matches.

Identical shingle sets are deduplicated before the join. Rows are compared by their own text, so IDs
may be null or duplicated. The corpus is scanned three times, and only candidate texts are shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import tables
from spinmart.llm.bloom import BloomFilter
from spinmart.llm.columns import packed, unpack_rows
from spinmart.llm.prefix_join import PrefixJoin
from spinmart.llm.shingles import Shingler, find_isolated_sets
from spinmart.operators.joins import lookup_join
from spinmart.operators.ranking import first_per_group
from spinmart.storage.scratch import Scratch, materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Return matching pairs of distinct sets in `docs` (`doc_id`, `text`), with their `similarity`.

    Each shingle set is identified by its smallest ID, like `copy_of` in `duplicate_classes`. The
    pair count is quadratic in cluster size; to group documents, use that function instead.
    """
    with _build_corpus(docs, words, percent) as corpus:
        ids = corpus.suspects.select("set_id", "copy_of")
        edges = lookup_join(corpus.join.links(), ids, ["set_id"])
        edges = lookup_join(edges, ids.toDF("other_set_id", "other"), ["other_set_id"])
        sorted_ids = F.sort_array(F.array("copy_of", "other"))
        similarity = (F.col("n_common") / F.col("n_union")).alias("similarity")
        pairs = edges.select(
            sorted_ids[0].alias("doc_id"),
            sorted_ids[1].alias("other_doc_id"),
            similarity,
        )
        return materialize(pairs, "similar-pairs")


def duplicate_classes(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Return the shingle count and duplicate cluster for each row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest ID in the row's connected component, and `class_size` is that
    component's row count. `copy_of` is the smallest ID with an identical shingle set.
    """
    return _assign_duplicate_classes(docs, words, percent).select(
        "row.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("keeper", "row").doc_id.alias("component_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("copy_of", "row.doc_id").alias("copy_of"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each duplicate cluster, unchanged.

    Ties on ID are broken by hash. Rows with null or blank text are always kept.
    """
    duplicates = _assign_duplicate_classes(docs, words, percent).filter(
        "class_size > 1"
    )
    keep_flags = duplicates.select(
        "row", (F.col("row") == F.col("keeper")).alias("stays")
    ).distinct()
    keep_flags = materialize(keep_flags, "duplicates")

    # Most rows have no duplicate, and the Bloom filter lets them skip the shuffle.
    candidates, unique_rows = BloomFilter(keep_flags, "row").split(
        packed(docs, row=_row_key())
    )
    flagged = lookup_join(candidates, keep_flags, ["row"], "left")
    flagged = materialize(
        flagged.filter(~F.col("stays").eqNullSafe(False)), "duplicates"
    )
    tie_break = F.xxhash64(F.to_json("input")).asc()
    canonical_rows = first_per_group(flagged.filter("stays"), ["row"], [tie_break])
    retained = [unique_rows, flagged.filter(F.isnull("stays")), canonical_rows]
    unique, false_positives, canonical = (rows.select("input") for rows in retained)
    return unpack_rows(unique.union(false_positives).union(canonical))


def _row_key() -> Column:
    """Build a row key whose sort order ranks the preferred canonical row first."""
    return F.struct(
        F.isnull("doc_id").alias("is_nameless"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )


class _Corpus(NamedTuple):
    """Per-row summaries, distinct shingle sets, candidate sets and the candidates' prefix join."""

    members: DataFrame
    distinct: DataFrame
    suspects: DataFrame
    join: PrefixJoin
    scratch: Scratch


@contextmanager
def _build_corpus(docs: DataFrame, words: int, percent: int) -> Iterator[_Corpus]:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    spark = docs.sparkSession
    shingler = Shingler(words)
    texts = docs.select(_row_key().alias("row"), "text")

    with _eager_shuffle_cleanup(spark), Scratch(spark, "near-duplicates") as scratch:
        summaries = texts.select("row", shingler.summary("text").alias("set"))
        members = materialize(summaries.select("row", "set.*"), "shingle-sets")
        (total_shingles,) = members.agg(F.sum("size")).first()
        by_set = members.filter("size > 0").groupBy("digest")
        distinct_sets = by_set.agg(
            F.min("row").alias("row"), F.count("*").alias("copies")
        )
        distinct_sets = scratch.save(
            distinct_sets.withColumn("copy_of", F.col("row.doc_id"))
        )

        isolated = find_isolated_sets(texts, shingler, percent, total_shingles or 0)
        candidates = distinct_sets.join(isolated, "digest", "left_anti")
        candidates = scratch.save(
            candidates.withColumn("set_id", F.monotonically_increasing_id())
        )

        prefiltered, _ = BloomFilter(candidates, "row").split(texts)
        candidate_texts = prefiltered.dropDuplicates(["row"]).join(
            candidates.select("row", "set_id"), "row"
        )
        sets = scratch.save(
            candidate_texts.select(
                "set_id", shingler.shingles("text").alias("shingles")
            )
        )
        yield _Corpus(
            members,
            distinct_sets,
            candidates,
            PrefixJoin(sets, percent, scratch),
            scratch,
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files without waiting for GC, since every step materializes its result."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _assign_duplicate_classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return row summaries, with the canonical row (`keeper`) and `class_size` for duplicates."""
    with _build_corpus(docs, words, percent) as (
        members,
        distinct_sets,
        candidates,
        join,
        scratch,
    ):
        clustered = scratch.save(lookup_join(candidates, join.components(), ["set_id"]))
        cluster_stats = clustered.groupBy("component").agg(
            F.min("row").alias("keeper"), F.sum("copies").alias("class_size")
        )
        clustered = clustered.select("digest", "component")
        clustered = lookup_join(clustered, scratch.save(cluster_stats), ["component"])
        clusters = distinct_sets.join(clustered, "digest", "left").select(
            "digest",
            "copy_of",
            F.coalesce("keeper", "row").alias("keeper"),
            F.coalesce("class_size", "copies").alias("class_size"),
        )
        clusters = materialize(clusters.filter("class_size > 1"), "duplicate-classes")
    return lookup_join(members, clusters, ["digest"], "left")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% or higher Jaccard similarity of five-word shingles."""
    return duplicate_classes(tables.documents(spark, data_dir))
