"""Test the Jaccard similarity join against a brute-force comparison of all shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from editpulse.llm import definitions, jaccard, queries, shingles
from editpulse.llm.jaccard import JaccardJoin, drop_near_duplicates
from editpulse.llm.links import join_tiles
from editpulse.llm.skipping import SkippingJoin
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    query_table,
    replace_random_words,
    get_component_labels,
    prose,
)
from tests.tables import create_dataframe


def get_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def assert_matches_brute_force(
    join: JaccardJoin, texts: dict, width=5, threshold=0.75
) -> None:
    shingle_sets = {id: get_shingles(text, width) for id, text in texts.items()}
    similarities = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a] & shingle_sets[b]
    }
    edges = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }
    expected = [
        (id, len(shingle_sets[id]), label)
        for id, label in get_component_labels(shingle_sets, edges).items()
    ]
    assert sorted(map(tuple, join.groups().collect())) == sorted(expected)

    duplicate_ids = {b for (_, b), similarity in edges.items() if similarity == 1}
    expected_pairs = [
        (*pair, edges[pair]) for pair in edges if duplicate_ids.isdisjoint(pair)
    ]
    assert sorted(map(tuple, join.pairs().collect())) == expected_pairs
    assert {
        id for id, canonical_id in join.members.collect() if id != canonical_id
    } == duplicate_ids


def make_skewed_corpus() -> dict[int, str]:
    """Build a corpus with large exact and near-duplicate groups, an edit chain and a shared passage."""
    rng = random.Random(1)
    base_text = prose(rng, 120)
    passage = prose(rng, 60)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [prose(rng, 30)] * 100 + edit_chain
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(100)
    ]
    texts += [f"{passage} {prose(rng, rng.randint(0, 40))}" for _ in range(70)]
    return dict(zip(rng.sample(range(-100, 1000), len(texts)), texts))


def test_sample_components_match_sql_definition(spark, samples):
    expected = query_table(
        samples / "sf0.01", "documents", definitions.SHINGLE_COMPONENTS
    )
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    assert_same_rows(queries.jaccard_join(spark, str(samples / "sf0.01")), expected)


def test_finds_all_pairs_with_hot_shingles_and_large_posting_lists(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard, "CHUNK_SETS", 12)
    monkeypatch.setattr(shingles, "PLANNING_STEP", 2)
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 600)
    texts = make_skewed_corpus()
    assert_matches_brute_force(
        JaccardJoin(create_dataframe(spark, texts.items(), DOCS_SCHEMA)), texts
    )


@pytest.mark.parametrize("least_own_words", [10, 15])
def test_shared_passage_does_not_cause_all_pairs_comparison(
    spark, monkeypatch, least_own_words
):
    shuffle_row_counts = []

    def spy_join_tiles(entries, partners, *args):
        shuffle_row_counts.append(entries.select(F.explode(partners)).count())
        return join_tiles(entries, partners, *args)

    monkeypatch.setattr(jaccard, "CHUNK_SETS", 12)
    monkeypatch.setattr(jaccard, "join_tiles", spy_join_tiles)
    rng = random.Random(4)
    passage = prose(rng, 84)
    suffix_lengths = [least_own_words, *(rng.randint(15, 26) for _ in range(360))]
    texts = {
        id: f"{passage} {id} {prose(rng, length - 1)}"
        for id, length in enumerate(suffix_lengths)
    }
    texts[400] = " ".join(passage.split()[:9])
    join = JaccardJoin(create_dataframe(spark, texts.items(), DOCS_SCHEMA))
    join.groups()
    assert sum(shuffle_row_counts) < 2 * len(texts)
    assert_matches_brute_force(join, texts)


def test_custom_width_and_threshold_on_highly_overlapping_texts(spark):
    rng = random.Random(2)
    texts = {
        id: " ".join(rng.choices("abcde", k=rng.randint(0, 14))) for id in range(250)
    }
    join = JaccardJoin(
        create_dataframe(spark, texts.items(), DOCS_SCHEMA), width=2, threshold=0.5
    )
    assert_matches_brute_force(join, texts, width=2, threshold=0.5)


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(3), 500_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        " one\x0bTWO ",
        "one two",
        "É",
        "é",
        "a " * 9,
    ]
    texts += [
        "a " * 5,
        "a " * 4,
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "\0",
        long_text,
        long_text + " more",
    ]
    texts = dict(enumerate(texts))
    rows = [
        (*row, 0, "clash")
        for row in [*texts.items(), (4, "One two"), (7, "A"), (None, "é")]
    ]
    docs_df = create_dataframe(spark, rows, f"{DOCS_SCHEMA}, id int, row string")
    assert_matches_brute_force(JaccardJoin(docs_df), texts)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [None, *(id for id in texts if id not in (5, 6, 10, 13, 16))]
    assert [
        id for (id,) in deduplicated_df.select("doc_id").orderBy("doc_id").collect()
    ] == expected


def make_skipping_join(*set_specs: tuple[int, list[int], int]) -> SkippingJoin:
    """Build a single-anchor SkippingJoin from (size, shared tokens, prefix length) tuples."""
    table = pa.Table.from_pylist(
        [
            {
                "size": size,
                "tokens": tokens,
                "weights": [1] * len(tokens),
                "anchors": [0] * prefix_length,
            }
            for size, tokens, prefix_length in set_specs
        ]
    )
    return SkippingJoin(table, 0, np.ones(len(set_specs), bool), Fraction(3, 4))


def test_position_filter_skips_entries_without_reading_them():
    join = make_skipping_join(*[(100, list(range(80)), 6)] * 50)
    assert not list(join.answers(np.ones(50, bool)))
    assert join.entries_read == 0


def test_similar_sets_reuse_computed_overlaps():
    set_specs = [
        (39, [token for token in range(40) if token != omitted], 10)
        for omitted in range(40)
    ]
    join = make_skipping_join(*set_specs)
    overlaps = np.concatenate(
        [batch for _, _, batch in join.answers(np.ones(40, bool))]
    )
    assert overlaps.tolist() == [38] * 780
    assert join.overlaps_derived == 780 - 39
