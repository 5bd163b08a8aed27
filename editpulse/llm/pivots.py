"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points (pivots), as in Amato,
Gennaro and Savino, "MI-File: using inverted files for scalable approximate similarity search"
(2014). The vector is indexed in the posting lists of the first few. Vectors in the same list that
share enough pivots are candidate pairs, which are verified by cosine similarity.

The denser the pivots around a pair, the less its two signatures agree. Each run therefore measures
recall on probe vectors and widens the pivot window as needed, falling back to comparing all pairs.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import (
    flatten_lists,
    get_list_lengths,
    build_list_array,
    to_padded_matrix,
    concat_ranges,
)
from editpulse.llm.columns import is_finite, deduplicate_by_key
from editpulse.llm.links import (
    all_chunk_ids,
    deduplicate_by_fingerprint,
    join_tiles,
    unite,
    with_chunks,
    with_component,
)
from editpulse.operators.graphs import connected_components
from editpulse.operators.joins import lookup_join, get_shuffle_partitions
from editpulse.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Posting list chunks are sized to match an average partition, clamped to these bounds.
LEAST_CHUNK_VECTORS, CHUNK_VECTORS = 128, 4096

# Size limit for the pivot matrix, since it is sent to every task.
PIVOT_BYTES = 64 * 2**20

# Ratio between the widths of successive candidate windows.
_WINDOW_GROWTH_FACTOR = 1.25

_BATCH_ROWS = 64


@dataclass(frozen=True)
class PivotSettings:
    """The initial pivot window, and the target recall it is widened to reach."""

    # Signature length in pivots, and the number of posting lists each vector is indexed in.
    described_by: int = 12
    filed_under: int = 5
    min_shared: int = 4
    # For n vectors, 4 * sqrt(n) pivots are sampled, up to this limit.
    max_pivots: int = 65_536
    seed: int = 0
    # Fraction of the probes' links that the window must find. At 1, all pairs are compared.
    recall: float = 0.99
    probes: int = 4096

    def __post_init__(self):
        counts = (self.filed_under, self.min_shared)
        if not 0 < min(counts) <= max(counts) <= self.described_by <= self.max_pivots:
            raise ValueError(
                "Need 0 < filed_under, min_shared <= described_by <= max_pivots"
            )
        if not 0 < self.recall <= 1 <= self.probes:
            raise ValueError("Need 0 < recall <= 1 <= probes")


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two so squaring cannot overflow."""
    matrix = to_padded_matrix(vectors, width, np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors, width)
    return (matrix / norms[:, None]).astype(np.float32)


def _sample_vectors(vectors: DataFrame, rows: int, count: int, seed: int) -> pa.Table:
    bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(rows + 1))
    sampled = vectors.filter(bucket < 2 * count).orderBy(bucket, "id")
    return sampled.select("id", "vector").limit(count).toArrow()


def _choose_pivots(
    vectors: DataFrame, threshold: float, settings: PivotSettings
) -> np.ndarray:
    """Sample pivots, replacing near duplicates of earlier samples with random unit vectors.

    Multiple pivots in one near-duplicate cluster would split it across their posting lists.
    """
    n_rows, width = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    target_count = min(
        max(4 * math.isqrt(n_rows), 256),
        settings.max_pivots,
        PIVOT_BYTES // (4 * width),
    )
    n_pivots = max(target_count, settings.described_by)
    sampled = _normalize_vectors(
        _sample_vectors(vectors, n_rows, n_pivots, settings.seed)["vector"], width
    )

    pivots = np.random.default_rng(settings.seed).standard_normal(
        (n_pivots, width), np.float32
    )
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    for start in range(0, len(sampled), _BATCH_ROWS):
        stop = start + _BATCH_ROWS
        is_similar = sampled[start:stop] @ sampled[:stop].T >= 2 * threshold - 1
        distinct_rows = start + np.flatnonzero(
            ~np.tril(is_similar, start - 1).any(axis=1)
        )
        pivots[distinct_rows] = sampled[distinct_rows]
    return pivots


def _find_nearest_pivots(rows: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest pivots, nearest first."""
    signatures = np.empty((len(rows), k), np.int32)
    for start in range(0, len(rows), _BATCH_ROWS):
        distances = -(rows[start : start + _BATCH_ROWS] @ pivots.T)
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(distances, nearest, 1).argsort(axis=1)
        signatures[start : start + _BATCH_ROWS] = np.take_along_axis(nearest, order, 1)
    return signatures


def _pivot_permutation(vector: Column, pivots: np.ndarray, k: int) -> Column:
    @F.arrow_udf("array<int>")
    def nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = _normalize_vectors(
                    batch.slice(start, _BATCH_ROWS), pivots.shape[1]
                )
                yield build_list_array(
                    _find_nearest_pivots(rows, pivots, k).ravel(), np.full(len(rows), k)
                )

    return nearest_pivots(vector)


def _get_candidate_windows(settings: PivotSettings, pivots: int) -> list[PivotSettings]:
    """Return increasingly wide windows, while they can yield fewer pairs than brute force."""
    windows = [settings]
    while (
        n_lists := math.ceil(windows[-1].filed_under * _WINDOW_GROWTH_FACTOR)
    ) ** 2 < pivots:
        signature_length = min(
            n_lists * settings.described_by // settings.filed_under, pivots
        )
        windows.append(
            replace(settings, described_by=signature_length, filed_under=n_lists)
        )
    return windows


class _RecallProbes:
    """Sampled vectors whose links are used to estimate the recall of each candidate window."""

    def __init__(
        self, sample: pa.Table, pivots: np.ndarray, windows: list[PivotSettings]
    ):
        self.pivots, self.windows = pivots, windows
        self.ids = sample["id"].to_numpy()
        self.directions = _normalize_vectors(sample["vector"], pivots.shape[1])
        self.described = _find_nearest_pivots(
            self.directions, pivots, windows[-1].described_by
        )

    def misses(
        self, vectors: np.ndarray, rows: np.ndarray, probes: np.ndarray
    ) -> np.ndarray:
        """Count the windows too narrow to find each pair of a ``vectors`` row and a probe."""
        k = self.described.shape[1]
        ranks = np.full((len(vectors), len(self.pivots)), k, np.int32)
        np.put_along_axis(
            ranks, _find_nearest_pivots(vectors, self.pivots, k), np.arange(k), 1
        )
        miss_counts = np.zeros(len(rows), np.int64)
        missed_pairs = np.arange(len(rows))
        for window in self.windows:
            signatures = self.described[probes[missed_pairs], : window.described_by]
            pivot_ranks = ranks[rows[missed_pairs, None], signatures]
            shares_list = (
                pivot_ranks[:, : window.filed_under] < window.filed_under
            ).any(axis=1)
            n_shared = (pivot_ranks < window.described_by).sum(axis=1)
            missed_pairs = missed_pairs[~shares_list | (n_shared < window.min_shared)]
            miss_counts[missed_pairs] += 1
        return miss_counts

    def recall_in(self, vectors: DataFrame, threshold: float) -> np.ndarray:
        """Return each window's recall against brute force, averaged over probes that have links.

        Averaging per link would let one large near-duplicate cluster mask misses elsewhere. Such a
        cluster has many links per vector, so tasks return counts instead of individual links.
        """
        shape = len(self.ids), len(self.windows) + 1

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            histogram = np.zeros(shape, np.int64)
            for batch in batches:
                for start in range(0, len(batch), _BATCH_ROWS):
                    sub_batch = batch.slice(start, _BATCH_ROWS)
                    unit_vectors = _normalize_vectors(
                        sub_batch["vector"], self.pivots.shape[1]
                    )
                    is_similar = unit_vectors @ self.directions.T >= threshold
                    is_similar &= sub_batch["id"].to_numpy()[:, None] != self.ids
                    if (has_links := is_similar.any(axis=1)).any():
                        rows, probes = np.nonzero(is_similar[has_links])
                        misses = self.misses(unit_vectors[has_links], rows, probes)
                        np.add.at(
                            histogram.ravel(),
                            np.ravel_multi_index((probes, misses), shape),
                            1,
                        )
            probes, misses = np.nonzero(histogram)
            yield pa.record_batch(
                {"probe": probes, "misses": misses, "n": histogram[probes, misses]}
            )

        partial_counts = vectors.select("id", "vector").mapInArrow(
            count_links, "probe long, misses long, n long"
        )
        counts = np.zeros(shape)
        for probe, misses, count in (
            partial_counts.groupBy("probe", "misses").sum("n").collect()
        ):
            counts[probe, misses] = count
        cumulative_hits = counts[counts.any(axis=1)].cumsum(axis=1)
        if not len(cumulative_hits):
            return np.ones(len(self.windows))
        return (cumulative_hits[:, :-1] / cumulative_hits[:, -1:]).mean(axis=0)

    def recall_at(self, threshold: float, seed: int) -> np.ndarray:
        """Return recall on synthetic neighbours at the threshold, as real links may be too rare."""
        orthogonal = np.random.default_rng(seed).standard_normal(
            self.directions.shape, np.float32
        )
        orthogonal -= (orthogonal * self.directions).sum(
            axis=1, keepdims=True
        ) * self.directions
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-9)
        neighbours = (
            threshold * self.directions + math.sqrt(1 - threshold**2) * orthogonal
        )
        batches = np.array_split(
            np.arange(len(neighbours)), math.ceil(len(neighbours) / _BATCH_ROWS)
        )
        misses = [
            self.misses(neighbours[batch], batch - batch[0], batch) for batch in batches
        ]
        return (np.concatenate(misses)[:, None] <= np.arange(len(self.windows))).mean(
            axis=0
        )


def _tune_window(
    vectors: DataFrame, pivots: np.ndarray, threshold: float, settings: PivotSettings
) -> tuple[np.ndarray, PivotSettings]:
    """Return the pivots and the narrowest window meeting target recall on real and synthetic links.

    If no window qualifies, fall back to a single pivot so that all pairs are compared.
    """
    seed = settings.seed + 1
    if settings.recall < 1 and (
        sample := _sample_vectors(vectors, vectors.count(), settings.probes, seed)
    ):
        probes = _RecallProbes(
            sample, pivots, _get_candidate_windows(settings, len(pivots))
        )
        real_recall = probes.recall_in(vectors, threshold)
        synthetic_recall = probes.recall_at(threshold, seed)
        for window, recall in zip(
            probes.windows, np.minimum(real_recall, synthetic_recall)
        ):
            logger.info(
                "Recall %.4f in %d of %d lists", recall, window.filed_under, len(pivots)
            )
            if recall >= settings.recall:
                return pivots, window
        logger.warning(
            "No window reaches a recall of %s; comparing all pairs", settings.recall
        )
    return pivots[:1], replace(settings, described_by=1, filed_under=1, min_shared=1)


def _count_shared_pivots(
    left_pivots: np.ndarray, right_pivots: np.ndarray
) -> Iterator[np.ndarray]:
    """For each batch of left rows, yield the number of pivots shared with each right row.

    Each pivot's posting list is read once per batch, however many rows contain that pivot.
    """
    k = right_pivots.shape[1]
    order = np.argsort(right_pivots, axis=None)
    sorted_pivots = right_pivots.ravel()[order]
    posting_rows = order // k
    for start in range(0, len(left_pivots), _BATCH_ROWS):
        pivots, inverse = np.unique(
            left_pivots[start : start + _BATCH_ROWS], return_inverse=True
        )
        offsets = np.searchsorted(sorted_pivots, pivots)
        counts = np.searchsorted(sorted_pivots, pivots, "right") - offsets
        membership = np.zeros((len(pivots), len(right_pivots)), np.min_scalar_type(k))
        membership[
            np.repeat(np.arange(len(pivots)), counts),
            posting_rows[concat_ranges(offsets, counts)],
        ] = 1
        yield sum(membership[column] for column in inverse.T)


def _candidates(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pivot: int,
    settings: PivotSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of left indices, right indices and a mask of pairs sharing enough pivots.

    Each pair is emitted once, from the lowest-numbered posting list that contains both vectors.
    """
    list_ids = signatures[:, : settings.filed_under]
    earlier_counts = _count_shared_pivots(
        np.where(list_ids < pivot, list_ids, -1)[left], list_ids[right]
    )
    shared_counts = _count_shared_pivots(signatures[left], signatures[right])
    left_rows = np.flatnonzero(left)
    right_rows = np.flatnonzero(right)
    for start, n_earlier, n_shared in zip(
        range(0, len(left_rows), _BATCH_ROWS), earlier_counts, shared_counts
    ):
        rows = left_rows[start : start + _BATCH_ROWS]
        pair_mask = (n_shared >= settings.min_shared) & (n_earlier == 0)
        pair_mask &= ~left[right_rows] | (right_rows < rows[:, None])
        if pair_mask.any():
            left_mask = pair_mask.any(axis=1)
            right_mask = pair_mask.any(axis=0)
            yield rows[left_mask], right_rows[right_mask], pair_mask[
                left_mask
            ].compress(right_mask, axis=1)


def _verify_candidates(
    threshold: float,
    settings: PivotSettings,
    pivot: int,
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> pa.Table:
    """Return each linked vector's link count and smallest connected id within the tile."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors, norms = _scale_vectors(
        tile["vector"], get_list_lengths(tile["vector"]).max()
    )
    signatures = flatten_lists(tile["pivots"]).reshape(len(tile), -1)
    roots = ids.copy()
    link_counts = np.zeros_like(ids)
    for left_rows, right_rows, pair_mask in _candidates(
        signatures, left, right, pivot, settings
    ):
        cosines = (
            vectors[left_rows]
            @ vectors[right_rows].T
            / np.outer(norms[left_rows], norms[right_rows])
        )
        links = pair_mask & (cosines >= threshold)
        has_links = links.any(axis=1)
        left_rows = left_rows[has_links]
        links = links[has_links]
        link_counts[left_rows] += links @ copies[right_rows]
        link_counts[right_rows] += copies[left_rows] @ links
        # Rows with the same first neighbour are connected, so merge them in a single union.
        first_neighbours = links.argmax(axis=1)
        for neighbour in np.unique(first_neighbours):
            in_group = first_neighbours == neighbour
            unite(
                roots,
                right_rows[neighbour],
                np.append(left_rows[in_group], right_rows[links[in_group].any(axis=0)]),
            )
    return pa.table({"id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def near_duplicates(
    embeddings: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.95,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Candidate pairs are linked if their double-precision cosine similarity is at least
    ``threshold``; identical vectors are always linked. Each connected component is identified by
    its smallest id, which is the row that is kept. The index is widened until recall on the probes
    reaches ``settings.recall``, and the measured recall is logged. A recall of 1 finds every link,
    in quadratic time.

    Vectors that are null, zero, or contain a null or non-finite element are never linked. Shorter
    vectors are zero-padded. Rows are deduplicated by ``key``, keeping the greatest vector, and rows
    with a null key are dropped. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    projected = embeddings.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    deduplicated = deduplicate_by_key(
        projected.filter("id IS NOT NULL"), "id", "vector"
    )
    valid = deduplicated.filter(
        is_finite("vector") & F.exists("vector", lambda x: x != 0)
    )
    fingerprint = F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    distinct, members = deduplicate_by_fingerprint(
        valid.withColumn("fingerprint", fingerprint)
    )

    pivots = _choose_pivots(distinct, threshold, settings)
    pivots, settings = _tune_window(distinct, pivots, threshold, settings)
    permutation = _pivot_permutation(F.col("vector"), pivots, settings.described_by)
    index = materialize(distinct.withColumn("pivots", permutation))
    postings = index.withColumn(
        "list", F.explode(F.slice("pivots", 1, settings.filed_under))
    )
    avg_partition_size = (
        index.count() * settings.filed_under / get_shuffle_partitions(index)
    )
    chunk_size = min(max(avg_partition_size, LEAST_CHUNK_VECTORS), CHUNK_VECTORS)
    chunked = with_chunks(postings, F.lit(1 / chunk_size))
    verify = partial(_verify_candidates, threshold, settings)
    schema = "id long, root long, links long"
    matches = materialize(join_tiles(chunked, all_chunk_ids(), verify, schema))

    exact_duplicate_links = distinct.filter("copies > 1").selectExpr("id", "copies - 1")
    link_counts = matches.selectExpr("id AS representative", "links").union(
        exact_duplicate_links
    )
    link_totals = link_counts.groupBy("representative").agg(
        F.sum("links").alias("links")
    )
    clustered = with_component(
        members, connected_components(matches.select("id", "root"))
    )
    linked = lookup_join(clustered, link_totals, ["representative"], spread_by=["id"])
    return (
        deduplicated.select("id")
        .join(linked, "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
