"""Word shingle sets for documents, reduced to the shingles shared with other documents.

Shingles are 64-bit hashes. They are bucketed by value to compute document frequencies, then
regrouped by document in ascending frequency order. Two optimizations keep the sets small without
changing any overlap: a shingle unique to one document only counts towards its set size, and
shingles that occur in exactly the same documents are merged into one *token*, weighted by the
number of shingles merged.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    pack_by_bucket,
    concat_ranges,
    release_memory,
    find_run_starts,
    iter_row_slices,
)
from editpulse.operators.joins import get_shuffle_partitions
from editpulse.storage.scratch import materialize

# Approximate number of shingle occurrences that a task counts at a time.
BUCKET_SHINGLES = 2_000_000

# One in this many documents is sampled to plan the buckets. The sample does not affect results.
PLANNING_STEP = 128

# A hot shingle must exceed this fraction of all occurrences, which bounds the hot key list.
_MIN_HOT_FRACTION = 1e-6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OCCURRENCE_SCHEMA = "bucket int, shingle array<long>, id array<long>, size array<int>"
_TOKEN_SCHEMA = (
    "bucket int, id array<long>, frequency array<long>, token array<long>, anchor array<long>, "
    "weight array<long>"
)
_SET_SCHEMA = "id long, size long, shared long, tokens array<long>, weights array<long>, anchors array<long>"


class _BucketLayout(NamedTuple):
    """The bucket count and the hot shingles that would cause skew, in ascending order."""

    buckets: int
    hot: np.ndarray
    frequencies: np.ndarray
    anchors: np.ndarray

    def bucket_of(self, values: np.ndarray) -> np.ndarray:
        scaled = (_mix_bits(values).view(np.uint64) >> 32) * self.buckets >> 32
        return scaled.astype(np.min_scalar_type(self.buckets))

    def is_hot(self, shingles: np.ndarray) -> np.ndarray:
        return pc.is_in(shingles, pa.array(self.hot)).to_numpy(zero_copy_only=False)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values.view(np.uint64) + _HASH_MULTIPLIER
    for _ in range(3):
        mixed ^= mixed >> 29
        mixed *= _HASH_MULTIPLIER
    return mixed.view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(word_lists).cast("binary")
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    return hashes[encoded.indices.to_numpy()[non_empty]], row_indices[non_empty]


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles, and the shingle count per text."""
    hashes, row_indices = _hash_words(texts)
    word_counts = np.bincount(row_indices, minlength=len(texts))
    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    rolling = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        rolling = (
            rolling ^ (rolling >> 29) ^ padded[offset : offset + len(rolling)]
        ) * _HASH_MULTIPLIER

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = rolling[concat_ranges(starts[:-1], shingle_counts)].view(np.int64)
    for doc_shingles in np.split(shingles, np.cumsum(shingle_counts)):
        doc_shingles.sort()
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    distinct = find_run_starts(row_indices, shingles)
    return shingles[distinct], np.bincount(row_indices[distinct], minlength=len(texts))


def _iter_occurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of ``shingle`` and document ``id``, with ``size`` on each document's first row."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"]):
            shingles, sizes = build_shingle_sets(batch["text"][row_slice], width)
            size_column = np.zeros(len(shingles), np.int32)
            size_column[lengths_to_offsets(sizes)[:-1][sizes > 0]] = sizes[sizes > 0]
            ids = np.repeat(batch["id"][row_slice].to_numpy(), sizes)
            yield {"shingle": shingles, "id": ids, "size": size_column}


def _plan_bucket_layout(texts: DataFrame, width: int) -> _BucketLayout:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(pa.record_batch, _iter_occurrences(batches, width))

    sample = texts.filter(F.pmod(F.xxhash64("id"), F.lit(PLANNING_STEP)) == 0)
    counts = materialize(
        sample.mapInArrow(explode_shingles, "shingle long, id long, size int")
        .groupBy("shingle")
        .agg(
            (F.count("*") * PLANNING_STEP).alias("frequency"),
            F.min("id").alias("anchor"),
        )
    )
    total = counts.agg(F.sum("frequency")).first()[0] or 0
    num_buckets = max(math.ceil(total / BUCKET_SHINGLES), get_shuffle_partitions(texts))
    hot_threshold = max(BUCKET_SHINGLES / 8, total * _MIN_HOT_FRACTION)
    hot_shingles = (
        counts.filter(F.col("frequency") > hot_threshold).toArrow().sort_by("shingle")
    )
    return _BucketLayout(
        num_buckets, *(column.to_numpy() for column in hot_shingles.columns)
    )


def _partition_shingles(
    layout: _BucketLayout, width: int, batches: Iterator[pa.RecordBatch]
):
    """Bucket shingles by value. Hot shingles need no counting, so they are bucketed by document."""
    for occurrences in _iter_occurrences(batches, width):
        bucket_keys = np.where(
            layout.is_hot(occurrences["shingle"]),
            occurrences["id"],
            occurrences["shingle"],
        )
        yield pack_by_bucket(layout.bucket_of(bucket_keys), occurrences)


def _find_shared_tokens(
    shingles: np.ndarray, ids: np.ndarray, is_hot: np.ndarray
) -> list[np.ndarray]:
    """Return document id, frequency, token, anchor and weight for shared, non-hot shingles."""
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    order = order[
        (np.append(equals_next, False) | np.append(False, equals_next)) & ~is_hot[order]
    ]
    starts = find_run_starts(shingles[order])
    doc_ids = ids[order]
    counts = np.diff(starts, append=len(order))
    signatures = np.add.reduceat(_mix_bits(doc_ids), starts)
    tokens, first_indices, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    anchors, counts = (
        np.minimum.reduceat(doc_ids, starts)[first_indices],
        counts[first_indices],
    )
    token_columns = (
        np.repeat(column, counts) for column in (counts, tokens, anchors, weights)
    )
    return [doc_ids[concat_ranges(starts[first_indices], counts)], *token_columns]


def _count_bucket_tokens(layout: _BucketLayout, bucket: pa.Table) -> pa.Table:
    """Compute a bucket's tokens and rebucket by document. Zero-frequency rows hold set sizes."""
    shingles, ids, sizes = (
        flatten_lists(bucket[name]) for name in ("shingle", "id", "size")
    )
    is_hot = layout.is_hot(shingles)
    hot_indices = np.searchsorted(layout.hot, shingles[is_hot])
    parts = [
        (ids[sizes > 0], 0, 0, 0, sizes[sizes > 0]),
        (
            ids[is_hot],
            layout.frequencies[hot_indices],
            shingles[is_hot],
            layout.anchors[hot_indices],
            1,
        ),
        _find_shared_tokens(shingles, ids, is_hot),
    ]
    release_memory()
    columns = np.hstack([np.stack(np.broadcast_arrays(*part)) for part in parts])
    columns_by_name = dict(
        zip(("id", "frequency", "token", "anchor", "weight"), columns)
    )
    return pa.table(
        pack_by_bucket(layout.bucket_of(columns_by_name["id"]), columns_by_name)
    )


def _assemble_token_sets(threshold: Fraction, bucket: pa.Table) -> pa.Table:
    """Sort each document's tokens by ascending frequency and compute its prefix."""
    ids, frequencies, tokens = (
        flatten_lists(bucket[name]) for name in ("id", "frequency", "token")
    )
    order = np.lexsort([tokens, frequencies, ids])
    run_starts = find_run_starts(ids[order], frequencies[order], tokens[order])
    weights = np.add.reduceat(flatten_lists(bucket["weight"])[order], run_starts)
    order = order[run_starts]

    is_token = frequencies[order] > 0
    doc_starts = np.flatnonzero(~is_token)
    doc_indices = np.cumsum(~is_token) - 1
    sizes = weights[doc_starts]
    weight_offsets = lengths_to_offsets(weights * is_token)
    remaining = (
        weight_offsets[np.append(doc_starts[1:], len(order))][doc_indices]
        - weight_offsets[:-1]
    )
    scaled_min_overlap = sizes[doc_indices] * threshold.numerator
    in_prefix = is_token & (remaining * threshold.denominator >= scaled_min_overlap)
    prefix_lengths = np.bincount(doc_indices[in_prefix], minlength=len(doc_starts))
    output_mask = is_token & (prefix_lengths[doc_indices] > 0)
    lengths = np.bincount(doc_indices[output_mask], minlength=len(doc_starts))
    return pa.table(
        {
            "id": ids[order[doc_starts]],
            "size": sizes,
            "shared": remaining[doc_starts],
            "tokens": build_list_array(tokens[order[output_mask]], lengths),
            "weights": build_list_array(weights[output_mask], lengths),
            "anchors": build_list_array(
                flatten_lists(bucket["anchor"])[order[in_prefix]], prefix_lengths
            ),
        }
    )


def build_token_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build the token set of each ``text`` that contains words. Rows must have a unique ``id``.

    ``size`` is the shingle count, and ``shared`` is the number of shingles represented by
    ``tokens`` and ``weights``. Two sets can only reach ``threshold`` if their prefixes share a
    token. ``anchors`` has one entry per prefix token: the id of a document that contains the token,
    consistent across all sets. All three lists are empty for a set with too few shared shingles to
    match any other.
    """
    layout = _plan_bucket_layout(texts, width)
    occurrences = texts.mapInArrow(
        partial(_partition_shingles, layout, width), _OCCURRENCE_SCHEMA
    )
    tokens = occurrences.groupBy("bucket").applyInArrow(
        lambda table: _count_bucket_tokens(layout, table), _TOKEN_SCHEMA
    )
    token_sets = tokens.groupBy("bucket").applyInArrow(
        lambda table: _assemble_token_sets(threshold, table), _SET_SCHEMA
    )
    return materialize(token_sets)
