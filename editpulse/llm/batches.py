"""Helpers for processing Arrow batches and NumPy arrays in Spark tasks."""

import ctypes
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Target amount of text that a task processes at a time. A single longer text is never split.
SLICE_BYTES = 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to ``SLICE_BYTES``, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def iter_row_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices with about ``SLICE_BYTES`` of text each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // SLICE_BYTES)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast("binary").to_pylist()
    ]


def iter_string_batches(batches: Iterable[pa.Array]) -> Iterator[list[str]]:
    """Yield decoded strings in input order, in batches of about ``SLICE_BYTES``."""
    for texts in batches:
        for row_slice in iter_row_slices(texts):
            yield decode_strings(texts[row_slice])
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def get_list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_by_bucket(
    buckets: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Group values into one row of lists per bucket, which greatly reduces shuffle size."""
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    lengths = np.diff(starts, append=len(order))
    lists = {
        name: build_list_array(values[order], lengths)
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]].astype(np.int32), **lists})


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < get_list_lengths(vectors)[:, None]] = flatten_lists(
        vectors
    )
    return matrix
