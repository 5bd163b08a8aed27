"""Exact top-k search by inner product, with block-at-a-time pruning.

This follows Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). Weights may be negative here, so each dimension is split into two terms, one per sign.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.batches import (
    flatten_lists,
    get_list_lengths,
    to_padded_matrix,
    find_run_starts,
)
from editpulse.llm.columns import is_finite, deduplicate_by_key
from editpulse.operators.joins import get_shuffle_partitions

BLOCK_ROWS = 8

# A task searches one corpus shard for one query batch, each holding roughly this many values.
TASK_NUMBERS = 2**19

# Ids that differ only in these low bits share a shard, so that blocks hold consecutive ids.
_RUN_BITS = 6

# Maximum blocks per matrix multiplication, and per query between checks of its k-th score.
_STRIDE = 128

# Queries are grouped so that the bounds, or the scores of one multiplication, fit this many values.
_VALUES_PER_GROUP = 2**16

# A double represents every integer up to this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53

_INT64_INFO = np.iinfo(np.int64)
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null unless all are finite."""
    return F.when(
        is_finite(vector), F.transform(vector, lambda x: F.floor(x * float(scale)))
    )


class BlockIndex:
    """Vectors in blocks of consecutive ids, each block with its term maxima and forward index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        num_blocks = math.ceil(len(ids) / block_rows)
        slots = np.arange(num_blocks * block_rows).reshape(num_blocks, block_rows)
        # Pad the last block by repeating the last vector, which leaves its maxima unchanged.
        rows = np.argsort(ids)[np.minimum(slots, len(ids) - 1)]
        self.occupied = slots < len(ids)
        self.ids, self.forward = ids[rows], vectors[rows]
        self.maxima = np.hstack([self.forward.max(axis=1), -self.forward.min(axis=1)])
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, skip: np.ndarray | int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, best first, for one query or each row of a matrix.

        A query's ``skip`` id ranks last, so it is returned only if the index has fewer than ``k``
        other ids.

        Each query visits blocks in descending order of upper bound, until no bound reaches its
        k-th score. A visited block is scored once, for all queries in one matrix multiplication.
        """
        query_matrix = np.atleast_2d(queries)
        capacity = k if skip is None else k + 1
        upper_bounds = (
            np.maximum(np.hstack([query_matrix, -query_matrix]), 0) @ self.maxima.T
        )
        pending = np.argsort(-upper_bounds)
        unscored = np.ones(len(self.ids), bool)
        ids = np.empty((len(query_matrix), 0), np.int64)
        scores = upper_bounds[:, :0]
        stride = 1
        while pending.size and unscored.any():
            blocks = pending[:, :stride]
            pending = pending[:, stride:]
            if ids.shape[1] == capacity:
                block_bounds = np.take_along_axis(upper_bounds, blocks, 1)
                kth_scores = scores[:, -1:]
                if (block_bounds < kth_scores).all():
                    break
                wins_tie = (block_bounds == kth_scores) & (
                    self.ids[blocks, 0] < ids[:, -1:]
                )
                blocks = blocks[(block_bounds > kth_scores) | wins_tie]
            blocks = np.unique(blocks[unscored[blocks]])
            unscored[blocks] = False
            for start in range(0, len(blocks), _STRIDE):
                new_ids, new_scores = self._score(
                    blocks[start : start + _STRIDE], query_matrix
                )
                ids, scores = _select_top_k(
                    np.hstack([ids, new_ids]), np.hstack([scores, new_scores]), capacity
                )
            stride = min(2 * stride, _STRIDE)
        order = np.argsort(ids == np.reshape(skip, (-1, 1)), kind="stable")[:, :k]
        ids = np.take_along_axis(ids, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        return (ids, scores) if queries.ndim > 1 else (ids[0], scores[0])

    def _score(
        self, blocks: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores for ``blocks`` (sorted ascending), with one row per query."""
        self.blocks_scored += len(blocks)
        ids = self.ids[blocks][self.occupied[blocks]]
        vectors = self.forward[blocks].reshape(
            self.ids[0].size * len(blocks), queries.shape[1]
        )
        # Only trailing slots can be padding.
        return ids[None].repeat(len(queries), axis=0), queries @ vectors[: len(ids)].T


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` entries of each row, best first. Ties go to the smaller id."""
    k = min(k, scores.shape[1])
    flat_indices = np.flatnonzero(scores >= np.partition(scores, -k)[:, [-k]])
    rows = flat_indices // scores.shape[1]
    ids = ids.take(flat_indices)
    scores = scores.take(flat_indices)
    top_indices = np.lexsort([ids, -scores, rows])[
        find_run_starts(rows)[:, None] + np.arange(k)
    ]
    return ids[top_indices], scores[top_indices]


def _to_exact_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix of the fastest dtype that keeps scores exact.

    Prefers float64, which unlike int64 is multiplied by BLAS, then int64, then Python integers.
    """
    width = int(max(get_list_lengths(table["vector"]).max() for table in tables))
    components = (flatten_lists(table["vector"]) for table in tables)
    max_magnitudes = [
        max(int(values.max(initial=1)), -int(values.min(initial=0)))
        for values in components
    ]
    score_bound = width * math.prod(max_magnitudes)
    dtype = (
        np.float64
        if score_bound <= _MAX_EXACT_DOUBLE_INT
        else np.int64 if score_bound <= _INT64_INFO.max else object
    )
    return [to_padded_matrix(table["vector"], width, dtype) for table in tables]


def _when_valid_vector(value: Column) -> Column:
    """Return ``value`` for rows with a valid ``vector``, and null otherwise.

    Unlike a filter, this does not make Spark compute a derived vector a second time.
    """
    return F.when(is_finite("vector"), value)


def _partition_vectors(
    rows: DataFrame, key: str, vector: str, part: str
) -> tuple[DataFrame, int]:
    """Assign vectors to partitions of about ``TASK_NUMBERS`` valid values; also return the count."""
    vectors = rows.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    deduplicated = deduplicate_by_key(vectors, "id", "vector").filter(
        F.col("id").isNotNull()
    )
    num_values = (
        deduplicated.agg(F.sum(_when_valid_vector(F.size("vector") + 1))).first()[0]
        or 1
    )
    num_partitions = math.ceil(num_values / TASK_NUMBERS)
    run_hash = F.xxhash64(F.shiftright("id", _RUN_BITS))
    return (
        deduplicated.withColumn(
            part, F.pmod(run_hash, F.lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` corpus rows per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``key`` and a ``vector`` of integers; see :func:`quantize`. Ties go
    to the smaller id. With ``skip_own``, the corpus row with the query's own id is excluded.

    Rows with a null id, vector or component are ignored, and rows are deduplicated by id, keeping
    the greatest vector. Shorter vectors are zero-padded. Scores are clamped to the range of a long.
    If either input is empty, so is the result.

    Every query batch is paired with every corpus shard, so neither input has to fit in memory.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")

    def search_shard(query_batch: pa.Table, corpus_shard: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(query_batch) and len(corpus_shard):
            query_vectors, corpus_vectors = _to_exact_matrices(
                query_batch, corpus_shard
            )
            index = BlockIndex(
                corpus_shard["id"].to_numpy(), corpus_vectors, block_rows
            )
            del corpus_vectors  # The index has its own copy.
            group_size = max(
                _VALUES_PER_GROUP // max(len(index.ids), _STRIDE * block_rows), 1
            )
            for start in range(0, len(query_batch), group_size):
                query_ids = (
                    query_batch["id"].slice(start, group_size).to_numpy()[:, None]
                )
                skip = query_ids if skip_own else None
                ids, scores = index.search(
                    query_vectors[start : start + group_size], k, skip
                )
                clamped_scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(
                    np.int64
                )
                hits.append(
                    np.stack(np.broadcast_arrays(query_ids, ids, clamped_scores))[
                        :, ids != skip
                    ]
                )
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    query_batches, num_batches = _partition_vectors(queries, key, vector, "batch")
    corpus_shards, num_shards = _partition_vectors(corpus, key, vector, "shard")
    query_batches, corpus_shards = (
        df.withColumn(
            part, F.explode(_when_valid_vector(F.sequence(F.lit(0), F.lit(count - 1))))
        )
        .repartition(get_shuffle_partitions(corpus), "batch", "shard")
        .groupBy("batch", "shard")
        for df, part, count in (
            (query_batches, "shard", num_shards),
            (corpus_shards, "batch", num_batches),
        )
    )
    hits = query_batches.cogroup(corpus_shards).applyInArrow(search_shard, _HIT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
