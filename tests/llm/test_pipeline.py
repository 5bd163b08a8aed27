"""Test the pipeline on a corpus with injected quality issues, and every query on empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from editpulse.llm import queries
from editpulse.storage.scratch import materialize
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import replace_random_words, insulting, prose, write_rows


@pytest.fixture(scope="module")
def empty_corpus(samples, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table in ("documents", "labels", "embeddings", "pages"):
        write_rows(corpus_dir, table, [], like=samples / "sf0.001")
    return str(corpus_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, samples, tmp_path):
    rng = random.Random(1)
    clean = {id: prose(rng, 80) for id in range(300)}
    toxic = {id: insulting(rng, prose(rng, 80)) for id in range(300, 400)}
    duplicates = {
        id: replace_random_words(rng, clean[id % 3], id % 2) for id in range(400, 600)
    }
    # This password is fake.
    with_secrets = {600: f"{prose(rng, 50)} password = hunter2hunter2"}
    edge_cases = {601: None, 602: "", None: prose(rng, 80)}
    rows = [
        {
            "doc_id": id,
            "text": text,
            "source": "web" if (id or 0) % 8 else None,
            "n_chars": 0,
        }
        for id, text in (clean | toxic | duplicates | with_secrets | edge_cases).items()
    ]
    labels = [{"doc_id": id, "toxic": int(id in toxic)} for id in range(50, 380)]
    write_rows(tmp_path, "documents", rows + rows[:5], like=samples / "sf0.001")
    write_rows(tmp_path, "labels", labels, like=samples / "sf0.001")

    input_df = queries.read(spark, tmp_path, "documents").selectExpr(
        "*", "1 row", "2 weight"
    )
    docs_df, results = input_df, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results[name] = collect_records(docs_df)
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert set(id_counts["toxicity"]) == {
        *clean,
        *duplicates,
        *with_secrets,
        *edge_cases,
    }
    assert (
        id_counts["near_duplicates"]
        == id_counts["secrets"]
        == Counter([*clean, *with_secrets, *edge_cases])
    )
    [redacted_row] = [
        row for row in results["secrets"] if row not in results["near_duplicates"]
    ]
    assert redacted_row["text"].endswith("password = [SECRET]")
    assert redacted_row["n_chars"] == len(redacted_row["text"])
    before, after = (
        Counter(row["source"] for row in results[name])
        for name in ("secrets", "mixing")
    )
    assert after[None] > 1.5 * before[None] and after["web"] < before["web"]
    assert id_counts["bpe"] == id_counts["mixing"]
    assert all(row["n_tokens"] == len(row["token_ids"]) >= 50 for row in results["bpe"])
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), results["bpe"])


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
