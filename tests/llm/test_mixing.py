"""Test that source mixing weights match their definition and that sampling follows the weights."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from editpulse.llm.mixing import MixTarget, mix_sources, with_source_weights
from tests import brute_force
from tests.compare import assert_same_rows, physical_plan, collect_records
from tests.llm.corpus import DOCS_SCHEMA, prose
from tests.tables import create_dataframe

SOURCE_SIZES = {"web": 90_000, "books": 4500, "news": 4500, None: 1000}


def get_source_weights(spark, sizes: dict, **target_kwargs) -> dict:
    sizes_df = create_dataframe(
        spark, [*sizes.items(), ("blank", 0)], "source string, tokens long"
    )
    return {
        row.source: row
        for row in with_source_weights(sizes_df, MixTarget(**target_kwargs)).collect()
    }


def entropy(weights: list[float]) -> float:
    return -sum(x / sum(weights) * math.log2(x / sum(weights)) for x in weights)


@pytest.mark.parametrize("goal", [1.2, None])
def test_exponent_achieves_target_entropy(spark, goal):
    actual = get_source_weights(spark, SOURCE_SIZES, entropy=goal, max_epochs=100)
    raw_weights = {
        source: size ** actual[source].exponent for source, size in SOURCE_SIZES.items()
    }
    for source, raw_weight in raw_weights.items():
        assert actual[source].weight == pytest.approx(
            raw_weight / sum(raw_weights.values())
        )
    midpoint_entropy = (entropy(list(SOURCE_SIZES.values())) + 2) / 2
    assert entropy(list(raw_weights.values())) == pytest.approx(
        goal or midpoint_entropy
    )


def test_max_epochs_takes_precedence_over_entropy_and_budget(spark):
    assert get_source_weights(spark, SOURCE_SIZES, entropy=2, max_epochs=3)[
        None
    ].weight == pytest.approx(0.03)
    capped_weights = get_source_weights(spark, SOURCE_SIZES, max_epochs=2, budget=10**9)
    assert all(
        row.quota == 2 * row.tokens and row.exponent == 1
        for row in capped_weights.values()
    )


def test_preserves_proportions_when_target_entropy_is_already_met(spark):
    assert all(
        row.quota == row.tokens
        for row in get_source_weights(spark, SOURCE_SIZES, entropy=0.1).values()
    )


def test_sampling_fills_each_quota_epoch_by_epoch(spark, as_if_large):
    rng = random.Random(1)
    sources = ["web"] * 2500 + ["books"] * 400 + [None] * 150
    rows = [
        (id, prose(rng, rng.randint(1, 30)), source)
        for id, source in enumerate(sources)
    ]
    docs_df = create_dataframe(spark, rows, f"{DOCS_SCHEMA}, source string")
    mixed_df = mix_sources(docs_df)
    assert "Python" not in physical_plan(mixed_df)
    sampled_rows = collect_records(mixed_df)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())

    weights = get_source_weights(spark, sizes)
    for (source,), source_rows in brute_force.group_rows(
        sampled_rows, "source"
    ).items():
        quota = weights[source].quota
        assert quota - 30 < sum(row["n_tokens"] for row in source_rows) <= quota
        sample_counts, full_epochs = (
            Counter(row["doc_id"] for row in source_rows),
            quota // sizes[source],
        )
        assert {
            sample_counts[id] for id, _, doc_source in rows if doc_source == source
        } == {full_epochs, full_epochs + 1}
        first_half_tokens = sum(
            row["n_tokens"] for row in source_rows if row["position"] < 0.5
        )
        assert first_half_tokens == pytest.approx(quota / 2, rel=0.1)

    assert_same_rows(mix_sources(docs_df.repartition(3)), sampled_rows)
    assert {row.doc_id for row in mix_sources(docs_df, seed=1).collect()} != set(
        row["doc_id"] for row in sampled_rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "a b"),
        (3, "c"),
        (3, "c"),
        (4, "long " * 500_000),
    ]
    schema = f"{DOCS_SCHEMA}, source string, block int, weight string"
    docs_df = create_dataframe(
        spark, [(*row, None, 2, "clash") for row in rows], schema
    )
    sampled_rows = (
        mix_sources(docs_df).select("doc_id", "n_tokens", "block", "weight").collect()
    )
    expected = [(None, 2), (3, 1), (3, 1), (4, 500_000)]
    assert Counter(map(tuple, sampled_rows)) == Counter(
        (*row, 2, 1.0) for row in expected
    )
    assert (
        mix_sources(docs_df, MixTarget(budget=30), tokens=F.col("block")).count() == 15
    )


def test_block_of_duplicate_rows_is_truncated_at_token_budget(spark):
    duplicates_df = spark.range(30_000).selectExpr(
        "NULL AS doc_id", "'a b' AS text", "'web' AS source"
    )
    assert mix_sources(duplicates_df, MixTarget(budget=20_001)).count() == 10_000
