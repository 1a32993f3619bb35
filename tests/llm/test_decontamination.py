from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spinmart.llm import alignment, decontamination, tables
from spinmart.llm.batches import lengths_to_offsets
from spinmart.llm.decontamination import (
    MatchConfig,
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import create_docs_df, prose, write_table
from tests.support import create_local_df, collect_sorted_rows


def local_alignment_score(item, passage):
    """Compute the local alignment score cell by cell with the Smith-Waterman recurrence."""
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (
                alignment.MATCH if item_word == passage_word else alignment.MISMATCH
            )
            row.append(
                max(
                    0,
                    diagonal_score,
                    prev_row[i + 1] + alignment.GAP,
                    row[-1] + alignment.GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def create_items_df(spark, texts):
    return create_docs_df(spark, texts).toDF("item_id", "text")


def collect_leaks(spark, texts, items, **options):
    leaks_df = find_leaks(
        create_docs_df(spark, texts), create_items_df(spark, items), **options
    )
    return [row.leaks for row in sorted(leaks_df.select("doc_id", "leaks").collect())]


def brute_force_scores(texts, items):
    return {
        (doc_id, item_id, score)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := local_alignment_score(item, words))
        >= MatchConfig().needed_score(len(item))
    }


def collect_leak_scores(spark, texts, items, **options):
    leaks = collect_leaks(spark, map(" ".join, texts), map(" ".join, items), **options)
    return {
        (doc_id, leak.item_id, leak.score)
        for doc_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }


def test_alignment_matches_reference_smith_waterman():
    rng = Random(1)
    for _ in range(300):
        item, passage = (
            np.array(rng.choices(range(5), k=rng.randint(1, 25))) for _ in "ab"
        )
        score, item_end, end = alignment.find_alignment_end(item, passage)
        start = alignment.find_alignment_start(item, passage, item_end, end)
        assert (
            score
            == local_alignment_score(item, passage)
            == local_alignment_score(item, passage[start:end])
        )


@pytest.mark.parametrize("block_chars", [1_500, 10**6])
def test_edited_copy_scores_match_brute_force(spark, block_chars):
    rng = Random(2)
    items = [prose(rng, rng.randint(15, 60)) for _ in range(12)]

    def apply_random_edits(words):
        for word in words:
            yield from [word] if rng.random() > 0.2 else prose(rng, rng.randint(0, 2))

    texts = [prose(rng, 100) for _ in range(30)]
    texts += [
        [*prose(rng, 30), *apply_random_edits(item), *prose(rng, 30)]
        for item in items * 5
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := local_alignment_score(item, words))
        >= MatchConfig().needed_score(len(item))
    }
    leaks = collect_leaks(
        spark, map(" ".join, texts), map(" ".join, items), block_chars=block_chars
    )
    actual = {
        (doc_id, leak.item_id, leak.score)
        for doc_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }
    assert actual == expected and len(actual) > 50


def test_locates_leak_regardless_of_case_punctuation_and_unicode_form(spark):
    items = [
        "Which café opens first, the red one or the blue one?",
        "这是一个用来测试的问题",
    ]
    variant = "WHICH cafe\u0301 opens\nfirst:the “red” one, or the ｂｌｕｅ one"
    texts = [
        f"𝄞 -- {variant} and so on",
        "他说这是一个用来测试的问题。",
        "the red one or the other",
    ]
    (first_leak,), (second_leak,), no_leaks = collect_leaks(spark, texts, items)
    assert texts[0][first_leak.start : first_leak.end] == variant
    assert (first_leak.similarity, second_leak.item_id, no_leaks) == (1.0, 1, [])


def test_finds_heavily_duplicated_item_despite_shared_boilerplate(spark):
    rng = Random(3)
    preamble = "choose the one best answer to the question that follows here"
    items = [" ".join([preamble, *prose(rng, 8)]) for _ in range(60)]
    leaks = collect_leaks(spark, [preamble, *[items[7]] * 300], items)
    assert leaks[0] == [] and {
        (doc_leaks[0].item_id, doc_leaks[0].similarity) for doc_leaks in leaks[1:]
    } == {(7, 1)}


def test_finds_excerpt_of_long_item_at_end_of_long_document(spark):
    rng = Random(4)
    item = prose(rng, 500)
    text = " ".join([*(f"w{i}" for i in range(400_000)), *item[100:125]])
    ((leak,),) = collect_leaks(spark, [text], [" ".join(item)])
    assert (leak.score, leak.end) == (25 * alignment.MATCH, len(text))


def test_handles_nulls_duplicates_column_collisions_and_empty_tables(spark):
    item = "one two three four"
    items = create_items_df(spark, [None, "", "one two", item, item])
    clean_rows = [(None, None, "a"), (1, "", "b"), (1, "one two three", "c")] * 2
    docs = create_local_df(
        spark, "doc_id bigint, text string, leaks string", [*clean_rows, (1, item, "d")]
    )
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("leaks != 'd'")
    )
    assert collect_sorted_rows(
        find_leaks(docs, items).select(F.explode("leaks.item_id"))
    ) == [(3,)]
    for unusable_items in (items.limit(0), items.limit(3)):
        assert drop_contaminated(docs, unusable_items).count() == 7
    assert drop_contaminated(docs.limit(0), items).isEmpty()


def test_sample_data_leaks_match_verbatim_copies(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = [
        text
        for (text,) in collect_sorted_rows(tables.benchmark(spark, data_dir), "text")
    ]
    docs = collect_sorted_rows(tables.documents(spark, data_dir), "doc_id", "text")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert (
        collect_sorted_rows(benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
        == expected
    )


@pytest.mark.parametrize("with_verbatim", [False, True])
def test_finds_evenly_edited_copies_with_or_without_verbatim_copies(
    spark, with_verbatim
):
    rng = Random(5)
    # Synthetic edits: replace every fourth or fifth word.
    edits = [(step, offset) for step in (4, 5) for offset in range(step)] * 2
    items = [prose(rng, rng.randint(30, 60)) for _ in edits]
    texts = [
        ["edit" if i % step == offset else word for i, word in enumerate(item)]
        for item, (step, offset) in zip(items, edits)
    ]
    texts += items * with_verbatim
    expected = brute_force_scores(texts, items)
    assert len(expected) == len(texts)
    actual = collect_leak_scores(spark, texts, items)
    assert len(actual) == len(expected) and actual == expected


@pytest.mark.parametrize(
    "questions, block_chars", [(50, 10**6), (51, 10**6), (60, 50_000)]
)
def test_finds_passage_shared_by_many_items(spark, questions, block_chars):
    rng = Random(6)
    passage = prose(rng, 200)
    items = [[*prose(rng, n % 3), *passage, *prose(rng, 10)] for n in range(questions)]
    actual = collect_leak_scores(
        spark, [passage, passage[:19]], items, block_chars=block_chars
    )
    assert len(actual) == questions and actual == {
        (0, item_id, 400) for item_id in range(questions)
    }


@pytest.mark.parametrize("part_words", [5, 12])
def test_finds_templated_item_with_different_placeholder_values(spark, part_words):
    rng = Random(7)
    head, middle, tail = (prose(rng, part_words) for _ in range(3))
    *items, text = ([*head, f"x{n}", *middle, f"y{n}", *tail] for n in range(61))
    actual = collect_leak_scores(spark, [text], items)
    assert len(actual) == 60 and actual == brute_force_scores([text], items)


@pytest.mark.parametrize("block_chars", [4_000, 10**6])
def test_ignores_shared_preamble_without_missing_leaks_at_any_block_size(
    spark, block_chars
):
    preamble = [f"p{i}" for i in range(16)]
    items = [[*preamble, *(f"q{n}w{i}" for i in range(8))] for n in range(60)]
    preamble_with_excerpt = [*preamble, *["filler"] * 40, *items[3][10:]]
    texts = [preamble, items[1][:17], items[2], preamble_with_excerpt]
    assert collect_leak_scores(spark, texts, items, block_chars=block_chars) == {
        (2, 2, 48),
        (3, 3, 28),
    }


def test_score_upper_bound_and_memoization_preserve_alignments():
    rng = Random(8)

    def generate_sequence():
        return np.array(rng.choices(range(10), k=rng.randint(1, 25)), np.uint64)

    for _ in range(100):
        passage, shared, cache = generate_sequence(), generate_sequence(), {}
        items = [
            np.concatenate([generate_sequence()[:3], shared, generate_sequence()[:3]])
            for _ in range(5)
        ] + [passage]
        scores = [local_alignment_score(item, passage) for item in items]
        assert [
            alignment.find_alignment_end(item, passage, cache)[0] for item in items
        ] == scores
        offsets = lengths_to_offsets([len(item) for item in items])
        upper_bound = alignment.ScoreUpperBound(
            passage, lengths_to_offsets([len(passage)])
        )
        gains = upper_bound.gains(
            np.concatenate(items), offsets, np.zeros(len(items), int)
        )
        assert (alignment.max_subarray_sums(gains, offsets) >= scores).all()


def test_shared_passage_is_aligned_once():
    passage, cache = np.arange(800), {}
    for unique_word in range(1_001, 1_101, 2):
        assert alignment.find_alignment_end(
            np.r_[unique_word, passage, unique_word], passage, cache
        ) == (1_600, 801, 800)
    assert len(cache) < 250


def test_benchmark_leaks_lists_every_item_in_document(spark, tmp_path):
    rng = Random(9)
    full_item, excerpt, remainder = (" ".join(prose(rng, 30)) for _ in range(3))
    text = f"{excerpt} and then {full_item}"
    write_table(tmp_path, "documents", create_docs_df(spark, [text, "nothing to see"]))
    data_dir = write_table(
        tmp_path,
        "benchmark",
        create_items_df(spark, [full_item, f"{excerpt} {remainder}"]),
    )
    contaminated_row, clean_row = (
        benchmark_leaks(spark, data_dir).orderBy("doc_id").collect()
    )
    actual = [
        (leak.item_id, leak.score, text[leak.start : leak.end])
        for leak in contaminated_row.leaks
    ]
    assert actual == [(0, 60, full_item), (1, 60, excerpt)]
    assert (contaminated_row.n_items, contaminated_row.item_id, clean_row.leaks) == (
        2,
        0,
        [],
    )


def test_items_are_tokenized_only_on_executors(spark, monkeypatch):
    original_plain_words = decontamination._plain_words

    def tokenize_in_task_only(texts):
        if TaskContext.get() is None:
            raise RuntimeError("text was split outside a task")
        return original_plain_words(texts)

    monkeypatch.setattr(decontamination, "_plain_words", tokenize_in_task_only)
    items = [prose(Random(seed), 20) for seed in range(4)]
    assert collect_leak_scores(spark, items, items, block_chars=300) == {
        (n, n, 40) for n in range(4)
    }
