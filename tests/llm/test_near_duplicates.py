"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from spinmart.llm import bloom, prefix_join
from spinmart.llm.near_duplicates import (
    drop_near_duplicates,
    duplicate_classes,
    similar_pairs,
)
from spinmart.llm.shingles import Shingler, find_isolated_sets
from tests import brute_force
from tests.llm.support import create_docs_df, prose
from tests.support import assert_same_rows, create_local_df, collect_sorted_rows


def get_shingles(text, n):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n + 1, bool(words)))
    return frozenset(tuple(words[start : start + n]) for start in starts)


def brute_force_similar_pairs(shingle_sets, percent):
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b):
            yield a, b, len(set_a & set_b) / len(set_a | set_b)


def brute_force_clusters(texts, n=5, percent=80):
    sets = [get_shingles(text, n) for text in texts]
    roots = brute_force.components(
        range(len(sets)),
        [pair[:2] for pair in brute_force_similar_pairs(sets, percent)],
    )
    sizes = Counter(roots.values())
    return [
        (
            doc_id,
            len(shingles),
            roots[doc_id],
            sizes[roots[doc_id]],
            sets.index(shingles) if shingles else doc_id,
        )
        for doc_id, shingles in enumerate(sets)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
    return words


def generate_near_duplicates(rng):
    """Generate chains and clusters of texts near the threshold, some sharing a long header."""
    header, texts = prose(rng, 40), []
    for size in (12, 30, 60, 60, 150, 400):
        variants = [header * rng.randint(0, 1) + prose(rng, size)]
        for _ in range(40):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, size // 30 + 1)
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    prefixes = [" ".join(map(str, range(length))) for length in (7, 8, 9, 11)]
    edge_cases = [
        None,
        "",
        " \n",
        None,
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "x " * 5,
        "x " * 900,
    ]
    words = prose(Random(0), 60_000)
    texts = [
        *generate_near_duplicates(Random(1)),
        *prefixes,
        *edge_cases,
        " ".join(words),
        " ".join(words[9_000:]),
    ]
    assert_same_rows(
        duplicate_classes(create_docs_df(spark, texts)), brute_force_clusters(texts)
    )


def test_clusters_match_brute_force_when_hubs_resolve_few_pairs(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(prefix_join, "_COMPARISONS_PER_ENTRY", 0)
    monkeypatch.setattr(bloom, "MOST_WORDS", 1)
    rng = Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(4, 9))) for _ in range(150)
    ]
    assert_same_rows(
        duplicate_classes(create_docs_df(spark, texts), 1, 70),
        brute_force_clusters(texts, 1, 70),
    )


@pytest.mark.parametrize("n, percent", [(5, 80), (2, 50)])
def test_similar_pairs_match_brute_force(spark, n, percent):
    texts = generate_near_duplicates(Random(3))
    sets = [get_shingles(text, n) for text in texts]
    canonical_ids = set(map(sets.index, sets))
    expected = [
        pair
        for pair in brute_force_similar_pairs(sets, percent)
        if canonical_ids.issuperset(pair[:2])
    ]
    assert_same_rows(similar_pairs(create_docs_df(spark, texts), n, percent), expected)


def test_large_cluster_verifies_few_pairs_without_repeats(spark, monkeypatch):
    rng, verified_pairs = Random(4), []
    original_words = prose(rng, 200)
    texts = [" ".join(apply_random_edits(rng, original_words, 2)) for _ in range(1_500)]
    original_verify = prefix_join.PrefixJoin._verified

    def verify_spy(self, pairs_df):
        verified_pairs.extend(collect_sorted_rows(pairs_df))
        return original_verify(self, pairs_df)

    monkeypatch.setattr(prefix_join.PrefixJoin, "_verified", verify_spy)
    clusters_df = duplicate_classes(create_docs_df(spark, texts))
    assert set(collect_sorted_rows(clusters_df, "component_id", "class_size")) == {
        (0, len(texts))
    }
    assert len(set(verified_pairs)) == len(verified_pairs) < 8 * len(texts)


def test_unrelated_texts_are_detected_as_isolated(spark):
    rng = Random(5)
    header = prose(rng, 30)
    texts = [" ".join(header + prose(rng, 60)) for _ in range(200)]
    docs_df = create_docs_df(spark, [*texts, texts[0] + " more"])
    assert find_isolated_sets(docs_df, Shingler(5), 80, 10**9).count() == 199


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(
    spark, without_broadcasts
):
    text_a, text_b, text_c = (" ".join(prose(Random(seed), 80)) for seed in range(3))
    retained = [
        (3, text_a + " more", "a"),
        (3, text_b, "b"),
        (None, text_c, "c"),
        *[(8, None, "d")] * 2,
    ]
    duplicates = [
        (None, text_a, "e"),
        (5, text_a, "f"),
        retained[0],
        retained[1],
        retained[2],
    ]
    docs_df = create_local_df(
        spark, "doc_id bigint, text string, row string", duplicates + retained
    )
    deduplicated_df = drop_near_duplicates(docs_df.withColumn("input", F.lit(1)))
    assert_same_rows(deduplicated_df, [(*row, 1) for row in retained])


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        duplicate_classes(create_docs_df(spark, []), percent=0)
