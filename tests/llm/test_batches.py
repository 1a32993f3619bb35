"""Tests for the memory usage of a task and its Python worker."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spinmart.llm import batches

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def default_batches(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_worker_batches_do_not_exceed_slice_size(spark, default_batches):
    def get_buffer_sizes(texts):
        return pa.repeat(texts.get_total_buffer_size(), len(texts))

    docs = spark.range(2_000, numPartitions=1).select(
        F.rpad("id", 10_000, "x").alias("text")
    )
    sizes = [
        size
        for (size,) in docs.select(
            batches.map_texts("text", get_buffer_sizes, "bigint")
        ).collect()
    ]
    assert len(sizes) == 2_000 and max(sizes) <= batches.SLICE_BYTES


def test_preserves_user_configured_batch_size(spark, default_batches):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "12345678")
    batches.map_texts("text", lambda texts: texts, "string")
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "12345678"


def test_worker_releases_memory_at_end_of_partition(monkeypatch):
    trace = []
    monkeypatch.setattr(batches, "release_memory", lambda: trace.append("released"))
    for texts in batches.iter_text_slices(iter([pa.record_batch({"text": ["a"]})] * 2)):
        trace += texts.to_pylist()
    assert trace == ["a", "a", "released"]
