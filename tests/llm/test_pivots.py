"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from editpulse.llm import pivots
from editpulse.llm.pivots import near_duplicates
from tests.llm.corpus import get_component_labels
from tests.tables import create_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def collect_near_duplicates(spark, vectors: np.ndarray, **options) -> list:
    embeddings_df = create_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    return near_duplicates(embeddings_df, **options).orderBy("vec_id").collect()


def append_similar_vectors(
    rng: np.random.Generator, base_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=base_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    return np.vstack(
        [base_vectors, cosine * base_vectors + math.sqrt(1 - cosine**2) * orthogonal]
    )


def make_vectors_with_dense_cluster(
    rng: np.random.Generator, num_vectors: int
) -> np.ndarray:
    """Generate unit vectors, placing every third in a cluster with cosine similarity of about 0.8."""
    vectors = normalize_rows(rng.normal(size=(num_vectors, 64)))
    vectors[::3, 0] += 2
    return normalize_rows(vectors)


@pytest.mark.parametrize("common_direction", [0, 1])
def test_high_recall_and_no_false_positives_near_threshold(spark, common_direction):
    rng = np.random.default_rng(1)
    base_vectors, noise = rng.normal(size=(2, 2000, 64))
    base_vectors = normalize_rows(base_vectors + common_direction)
    orthogonal = normalize_rows(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(2000) % 4, 0.9501, 0.9499)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            7 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
        ]
    )

    expected = brute_force_adjacency(vectors).sum(axis=1)
    actual = np.array([row.n_links for row in collect_near_duplicates(spark, vectors)])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.9 * expected.sum()


def test_high_recall_in_dense_cluster_with_thousands_of_pivots(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Use the number of pivots that would be chosen for a million vectors.
    pivot_vectors = make_vectors_with_dense_cluster(rng, 4000).astype(np.float32)
    monkeypatch.setattr(pivots, "_choose_pivots", lambda *_: pivot_vectors)
    vectors = append_similar_vectors(
        rng, make_vectors_with_dense_cluster(rng, 3000), 0.951
    )

    edge_counts = np.array(
        [row.n_links for row in collect_near_duplicates(spark, vectors)]
    )
    assert edge_counts.max() == 1
    assert edge_counts[::3].mean() >= 0.95


@pytest.mark.parametrize("options", [{}, {"recall": 1}])
def test_falls_back_to_all_pairs_when_no_window_meets_recall_target(spark, options):
    vectors = normalize_rows(np.random.default_rng(4).normal(size=(400, 64)))
    settings = pivots.PivotSettings(**options)
    actual = collect_near_duplicates(spark, vectors, threshold=0.2, settings=settings)
    assert [row.n_links for row in actual] == list(
        (vectors @ vectors.T >= 0.2).sum(axis=1) - 1
    )


def test_counts_each_edge_once_with_large_posting_lists(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(pivots, "CHUNK_VECTORS", 30)
    rng = np.random.default_rng(2)
    centroid, *unrelated = rng.normal(size=(60, 16))
    angles = np.arange(12) / 5
    chain = np.outer(np.cos(angles), np.eye(16)[0]) + np.outer(
        np.sin(angles), np.eye(16)[1]
    )
    cluster = centroid + rng.normal(scale=0.03, size=(100, 16))
    vectors = rng.permutation(np.vstack([cluster, [centroid] * 80, chain, unrelated]))

    adjacency = brute_force_adjacency(vectors)
    labels = get_component_labels(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (id, adjacency[id].sum(), labels[id], labels[id] == id)
        for id in range(len(vectors))
    ]
    assert list(map(tuple, collect_near_duplicates(spark, vectors))) == expected


def get_verified_pairs(
    vectors, signatures, settings, pivot: int, diagonal: bool
) -> list[tuple]:
    """Verify one tile, pairing all rows if ``diagonal`` and even rows with odd rows otherwise."""
    ids = np.arange(len(vectors))
    columns = {
        "id": ids,
        "copies": ids % 3 + 1,
        "vector": list(vectors),
        "pivots": list(signatures),
    }
    left_mask, right_mask = (diagonal | (ids % 2 == side) for side in (0, 1))
    result = pivots._verify_candidates(
        0.95, settings, pivot, pa.table(columns), left_mask, right_mask
    )
    return list(zip(*result.to_pydict().values()))


@pytest.mark.parametrize("diagonal", [False, True])
def test_tile_merges_near_duplicates_in_few_union_calls(monkeypatch, diagonal):
    monkeypatch.setattr(pivots, "unite", Mock(wraps=pivots.unite))
    vectors = np.random.default_rng(5).normal(1, 0.01, size=(600, 16))
    actual = get_verified_pairs(
        vectors, [np.arange(12)] * 600, pivots.PivotSettings(), 0, diagonal
    )
    assert [root for _, root, _ in actual] == [0] * 600
    assert pivots.unite.call_count <= 10


@pytest.mark.parametrize("diagonal", [False, True])
def test_tile_matches_candidates_only_in_first_shared_posting_list(diagonal):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 3))
    signatures = [
        [4, *rng.permutation([*range(4), *range(5, 12)])[:5]] for _ in vectors
    ]
    adjacency = brute_force_adjacency(vectors)
    edges = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if adjacency[a, b]
        and (diagonal or a % 2 != b % 2)
        and len({*signatures[a]} & {*signatures[b]}) >= 4
        and min({*signatures[a][:3]} & {*signatures[b][:3]}) == 4
    ]
    edge_counts = [
        sum((a + b - id) % 3 + 1 for a, b in edges if id in (a, b)) for id in range(300)
    ]
    labels = get_component_labels(range(300), edges)
    expected = [
        (id, labels[id], count) for id, count in enumerate(edge_counts) if count
    ]
    settings = pivots.PivotSettings(described_by=6, filed_under=3)
    assert get_verified_pairs(vectors, signatures, settings, 4, diagonal) == expected


def test_recall_probes_do_not_emit_one_row_per_edge(spark, monkeypatch):
    vectors = np.random.default_rng(7).normal(1, 0.01, size=(200, 16))
    vectors_df = create_dataframe(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    ).coalesce(1)
    output_dfs = []

    def spy_map_in_arrow(*args, original=type(vectors_df).mapInArrow):
        output_dfs.append(original(*args))
        return output_dfs[-1]

    monkeypatch.setattr(type(vectors_df), "mapInArrow", spy_map_in_arrow)
    # With a single-pivot window, a probe only finds vectors that share its nearest pivot.
    settings = pivots.PivotSettings(1, 1, 1)
    pivot_vectors = np.eye(2, 16, dtype=np.float32)
    nearest_pivots = vectors[:, :2].argmax(axis=1)
    expected = (
        (nearest_pivots[:, None] == nearest_pivots).sum(axis=1) - 1
    ).mean() / 199
    [recall] = pivots._RecallProbes(
        vectors_df.toArrow(), pivot_vectors, [settings]
    ).recall_in(vectors_df, 0.95)
    assert recall == pytest.approx(expected)
    assert output_dfs[0].count() <= 2 * 200


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [(20, [1.0, 0.0]), (21, [1e-200]), (22, [1e200, 1.0, 1.0])]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        similar_rows[0],
        (None, [1.0, 0.0]),
        (23, [0.0, 1.0]),
    ]
    embeddings_df = create_dataframe(
        spark, [(*row, 0, 0) for row in rows], f"{SCHEMA}, id int, kept int"
    )
    expected = [(id, 0, id, True) for id in [*range(12), 23]]
    expected += [(id, 2, 20, id == 20) for id, _ in similar_rows]
    assert sorted(map(tuple, near_duplicates(embeddings_df).collect())) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_dataframe(spark, [], SCHEMA)).collect() == []
