"""Tests for top-k search against brute-force pairwise scoring."""

import math
from itertools import product

import numpy as np
import pytest

from editpulse.llm import definitions, queries, topk
from editpulse.llm.columns import is_finite
from editpulse.llm.topk import BlockIndex, quantize, top_k
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import query_table
from tests.tables import create_dataframe


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scored = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), id)
            for id, vector in vectors.items()
            if id != query_id
        )
        results += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_top_k_matches_sql_on_sample(spark, samples):
    expected = query_table(
        samples / "sf0.1", "embeddings", definitions.TOP_K_BY_INNER_PRODUCT
    )
    assert_same_rows(queries.top_k_search(spark, str(samples / "sf0.1")), expected)


@pytest.mark.parametrize("k", [1, 10])
def test_breaks_ties_by_smaller_id_across_shards_and_batches(spark, monkeypatch, k):
    monkeypatch.setattr(topk, "TASK_NUMBERS", 400)
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-1, 2, (400, 4)).tolist(), -50)
    )
    corpus_df = create_dataframe(
        spark, vectors.items(), "vec_id long, embedding array<int>"
    )
    result_df = top_k(corpus_df.filter("vec_id % 2 = 0"), corpus_df, k, block_rows=3)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, range(-50, 350, 2), k
    )


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.0001]),
        (2, [0.0, 0.0]),
        (3, [1.0]),
        (4, []),
        (5, [0.25, 0.25, 9.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [
        (*row, 0, "clash")
        for row in [*valid_rows, *invalid_rows, valid_rows[0], (3, [-1.0])]
    ]
    corpus_df = create_dataframe(
        spark, rows, "vec_id long, embedding array<float>, id int, score string"
    )
    corpus_df = corpus_df.withColumn("embedding", quantize("embedding"))
    vectors = {id: [math.floor(1024 * x) for x in vector] for id, vector in valid_rows}
    assert sorted(
        map(tuple, top_k(corpus_df, corpus_df).collect())
    ) == brute_force_top_k(vectors, vectors, 10)


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [2**40, 0]),
        (5, [-(2**40), 0]),
    ]
    corpus_df = create_dataframe(spark, rows, "vec_id long, embedding array<long>")
    result_df = (
        top_k(corpus_df.filter("vec_id = 1"), corpus_df)
        .orderBy("rank")
        .select("vec_id", "score")
    )
    expected = [(4, 2**63 - 1), (3, 2**62 + 3), (2, 2**62 + 2), (5, -(2**63))]
    assert list(map(tuple, result_df.collect())) == expected


def test_prunes_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-100, 100, (50, 32))
    vectors = np.repeat(centroids, 80, axis=0) + rng.integers(-5, 6, (4000, 32))
    index = BlockIndex(np.arange(4000), vectors, block_rows=8)
    ids, _ = index.search(centroids[7], 10, skip=None)
    assert (
        ids.tolist()
        == np.argsort(-(vectors @ centroids[7]), kind="stable")[:10].tolist()
    )
    assert index.blocks_scored <= 15


def test_batched_search_scores_each_block_at_most_once():
    vectors = np.random.default_rng(3).integers(-100, 100, (2003, 32))
    index = BlockIndex(np.arange(2003), vectors, block_rows=8)
    query_ids = np.arange(40)
    ids, _ = index.search(vectors[query_ids], 10, skip=query_ids)
    ranked = np.argsort(-(vectors[query_ids] @ vectors.T), kind="stable")
    assert ids.tolist() == [
        row[row != id][:10].tolist() for id, row in zip(query_ids, ranked)
    ]
    assert index.blocks_scored <= len(index.ids)


def test_batched_search_prunes_blocks():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-100, 100, (50, 32))
    vectors = np.repeat(centroids, 80, axis=0) + rng.integers(-5, 6, (4000, 32))
    index = BlockIndex(np.arange(4000), vectors, block_rows=8)
    ids, _ = index.search(centroids[:3], 10, skip=None)
    assert (
        ids.tolist()
        == np.argsort(-(centroids[:3] @ vectors.T), kind="stable")[:, :10].tolist()
    )
    assert index.blocks_scored <= 45


@pytest.mark.parametrize("bits", [26, 27])
def test_scores_stay_exact_at_double_precision_limit(spark, bits):
    vectors = {id: [2**bits, id] for id in range(1, 6)}
    corpus_df = create_dataframe(
        spark, vectors.items(), "vec_id long, embedding array<long>"
    )
    assert sorted(
        map(tuple, top_k(corpus_df, corpus_df).collect())
    ) == brute_force_top_k(vectors, vectors, 10)


@pytest.mark.parametrize("vector", [[], [3]])
def test_returns_self_match_only_when_requested(spark, vector):
    corpus_df = create_dataframe(
        spark, [(7, vector)], "vec_id long, embedding array<int>"
    )
    assert top_k(corpus_df, corpus_df).collect() == []
    actual = top_k(corpus_df, corpus_df, skip_own=False).collect()
    assert list(map(tuple, actual)) == [(7, 1, 7, sum(x * x for x in vector))]


def test_derived_vectors_are_computed_once_per_input(spark, samples):
    plan = physical_plan(queries.top_k_search(spark, str(samples / "sf0.01")))
    assert plan.count("transform(") == 2


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [None, 1]), (None, [1])]])
def test_returns_no_rows_when_either_input_has_no_valid_vectors(spark, rows):
    schema = "vec_id long, embedding array<int>"
    invalid_df = create_dataframe(spark, rows, schema)
    valid_df = create_dataframe(spark, [(3, [1]), (4, [2])], schema)
    assert (
        top_k(invalid_df, valid_df).collect()
        == top_k(valid_df, invalid_df).collect()
        == []
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_null_or_non_finite_component_invalidates_vector(spark, kind):
    max_value = float(np.finfo(np.float32 if kind == "float" else np.float64).max)
    finite = [-0.0, 1.0, max_value, -max_value]
    invalid = [None, math.nan, math.inf, -math.inf]
    vectors = [
        list(components)
        for size in range(3)
        for components in product(finite + invalid, repeat=size)
    ]
    rows = [
        (None, False),
        *((vector, all(x in finite for x in vector)) for vector in vectors),
    ]
    cases_df = create_dataframe(spark, rows, f"vector array<{kind}>, usable boolean")
    assert (
        cases_df.filter(~is_finite("vector").eqNullSafe(cases_df.usable)).collect()
        == []
    )
