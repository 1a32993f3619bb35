"""Helpers for running NumPy code over Arrow batches of text in size-limited slices."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spinmart.llm.columns import sanitize_text

# Intermediate arrays use tens of bytes per byte of text, so this determines task memory usage.
SLICE_BYTES = 2 * 1024**2
SLICE_ROWS = 2**16 - 1

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark closes a batch after the row that exceeds the limit, so leave headroom for that row.
_BATCH_BYTES = SLICE_BYTES * 15 // 16


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a byte limit.

    By default a batch holds up to 10,000 texts and is copied several times off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a text or list array with at most `SLICE_BYTES` bytes or elements each.

    A value that exceeds the limit gets its own slice.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = int(offsets.searchsorted(offsets[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_slices(
    values: Column | str,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func` as an Arrow UDF to each slice of `values` and the same rows of `extra_cols`."""

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if extra_cols else (batch,)
            for row_slice in slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)(values, *extra_cols)


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield text slices from a partition's single-column record batches."""
    for batch in batches:
        (texts,) = batch.columns
        yield from (texts[row_slice] for row_slice in slices(texts))
    release_memory()


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `map_slices` to a text column, treating null as ''."""
    return map_slices(sanitize_text(text), func, return_type)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment of `values`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(blobs: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string array, interpreted as `dtype`."""
    blobs = blobs.cast(pa.large_binary())
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including the first row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
