"""Tests for encoding, decoding and prefix token counts against the `tokenizers` library."""

import hashlib
import os
import struct
import sys
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spinmart.llm import bpe, tables, token_counts
from spinmart.llm.vocabulary import default_vocabulary, read_vocabulary
from tests.llm.support import create_docs_df, paragraph, values, write_table
from tests.support import assert_same_rows, collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\u00a0\u3000\x85\x1f\0'sStrevlmd1²é𝄞中!<|>-=",
    *[
        "  ",
        " ",
        "\n\n",
        "'re",
        "'ll",
        " the",
        "aaaa",
        "0000",
        "<|endoftext|>",
        "<|endof",
        "e\u0301",
    ],
]


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def encode_texts(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def generate_edge_case_texts(count):
    rng = Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def test_edge_case_encoding_matches_reference(vocabulary, library):
    texts = [
        *generate_edge_case_texts(20_000),
        *(char * size for char in "a=0 \n" for size in range(70)),
    ]
    encoded = bpe.encode_texts(pa.array(texts), bpe.MergeRanks(vocabulary))
    assert encoded.to_pylist() == encode_texts(library, texts)


def test_unicode_tokenization_matches_reference(vocabulary, library):
    code_points = [
        *range(0x3400),
        *range(0xE000, 0x20000, 3),
        *range(0x20000, sys.maxunicode, 997),
    ]
    texts = [f"{chr(code_point)}'s a{chr(code_point)}1" for code_point in code_points]
    encoded = bpe.encode_texts(pa.array(texts), bpe.MergeRanks(vocabulary))
    assert encoded.to_pylist() == encode_texts(library, texts)


def test_prefix_token_counts_match_encoding_each_prefix(vocabulary, library):
    texts = [
        *generate_edge_case_texts(5_000),
        "=" * 200,
        paragraph(Random(2), 100),
        "internationalization",
    ]
    prefix_counts = (
        token_counts.PrefixTokenCounter(vocabulary)
        .count_texts(pa.array(texts))
        .to_pylist()
    )
    prefixes = [text[:end] for text in texts for end in range(len(text) + 1)]
    expected = dict(zip(prefixes, map(len, encode_texts(library, prefixes))))
    for text, counts in zip(texts, prefix_counts, strict=True):
        assert counts == [expected[text[:end]] for end in range(len(text) + 1)], repr(
            text
        )


@pytest.fixture(scope="module")
def corpus(spark, data_root, tmp_path_factory):
    """Build a corpus of the sample documents plus null, empty, duplicate and very long texts."""
    sample_df = tables.documents(spark, str(data_root / "sf0.001")).select(
        "doc_id", "text"
    )
    long_text = paragraph(Random(3), 2_000) * 200
    edge_cases_df = create_docs_df(
        spark, [None, "", "", "<|endoftext|>", "ab" * 20_000, long_text]
    )
    docs_df = sample_df.union(edge_cases_df).withColumns(
        {"ids": F.lit(0), "counts": F.lit(0)}
    )
    docs = [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    return write_table(tmp_path_factory.mktemp("corpus"), "documents", docs_df), docs


def test_token_digests_match_reference(spark, corpus, library):
    data_dir, docs = corpus
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for (doc_id, _), ids in zip(
            docs, encode_texts(library, (text for _, text in docs))
        )
    ]
    assert_same_rows(bpe.token_digests(spark, data_dir), expected)


def test_token_budgets_match_reference(spark, corpus, library):
    data_dir, docs = corpus
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(
            docs, encode_texts(library, (text for _, text in docs))
        )
    ]
    budgets_df = token_counts.token_budgets(spark, data_dir)
    assert_same_rows(budgets_df.drop("chars_within_limit"), expected)


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = Random(4)
    id_lists = [
        rng.choices([*range(94, 256), 50256, 99_999], k=i % 9) for i in range(500)
    ]
    table = pa.table(
        {"ids": pa.array([*id_lists, None, [None, -1, 0]], pa.list_(pa.int32()))}
    )
    decoded = (
        spark.createDataFrame(table).select(bpe.decode("ids", vocabulary)).toArrow()[0]
    )
    assert decoded.to_pylist() == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "!",
    ]


def test_truncate_returns_longest_prefix_within_budget(spark, vocabulary, library):
    text = "Straightforward  internationalization, 𝄞 they're"
    counts = list(
        map(len, encode_texts(library, (text[:end] for end in range(len(text) + 1))))
    )
    budgets = range(-1, max(counts) + 2)
    counts_col = token_counts.prefix_token_counts("text", vocabulary)
    counts_df = create_docs_df(spark, [text]).withColumn("counts", counts_col)
    truncated_df = counts_df.select(
        *(token_counts.truncate("text", "counts", budget) for budget in budgets)
    )
    max_lengths = [
        max(end for end, n in enumerate(counts) if n <= budget)
        for budget in budgets[1:]
    ]
    assert list(truncated_df.first()) == [None, *(text[:end] for end in max_lengths)]


def test_handles_empty_input_and_invalid_utf8(spark, vocabulary, library):
    assert values(spark, [], bpe.encode("text", vocabulary)) == []
    assert values(spark, [], token_counts.prefix_token_counts("text", vocabulary)) == []
    invalid_utf8 = F.unhex("text").cast("string")
    assert values(
        spark, ["61ff"], bpe.encode(invalid_utf8, vocabulary)
    ) == encode_texts(library, ["a\ufffd"])


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
