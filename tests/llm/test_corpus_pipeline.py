from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spinmart.llm import tables
from tests.llm.support import create_docs_df, paragraph, write_table
from tests.support import create_local_df, collect_sorted_rows

_random = Random(1)
CLEAN, COPIED, HOST, PRIVATE = (paragraph(_random, 120) for _ in range(4))
BENCHMARK_ITEM = paragraph(_random, 30)
# Synthetic address used only for testing.
EMAIL_ADDRESS = "kim.oak@mail.example.com"
TEXTS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, COPIED.upper()),
    (3, COPIED + " More."),
    (4, COPIED),
    (5, f"{HOST} {BENCHMARK_ITEM}"),
    (None, f"{PRIVATE} {EMAIL_ADDRESS}"),
    (7, None),
    (8, ""),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, input string"
    write_table(corpus_dir, "documents", create_local_df(spark, schema, TEXTS))
    return write_table(
        corpus_dir,
        "benchmark",
        create_docs_df(spark, [BENCHMARK_ITEM]).toDF("item_id", "text"),
    )


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    pii_row, *other_rows = collect_sorted_rows(result, "doc_id", "text")
    assert other_rows == [(1, CLEAN), (3, COPIED + " More.")]
    assert (
        pii_row[1].startswith(PRIVATE)
        and "@" in pii_row[1]
        and EMAIL_ADDRESS not in pii_row[1]
    )
    counts_match = (F.length("text") == F.col("n_chars")) & (
        F.size("token_ids") == F.col("n_tokens")
    )
    assert result.filter(counts_match & F.col("restores_text")).count() == 3


@pytest.mark.parametrize("stage, rows", [*zip(corpus_pipeline.STAGES, [6, 7, 8, 9, 9])])
def test_each_stage_handles_edge_cases_and_preserves_columns(
    spark, data_dir, stage, rows
):
    docs = tables.documents(spark, data_dir)
    stage_name, run_stage = stage
    result = run_stage(spark, docs, data_dir)
    added_columns = (
        ["token_ids", "n_tokens", "restores_text"] if stage_name == "bpe" else []
    )
    assert (
        result.drop(*added_columns).dtypes == docs.dtypes
        and len(result.collect()) == rows
    )
