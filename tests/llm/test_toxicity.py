"""Tests for toxicity models against reference formulas and held-out labels."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from editpulse.llm import excerpts, kneser_ney, queries
from editpulse.llm.excerpts import score_with_distributed_lookup
from editpulse.llm.kneser_ney import fit_ratios, extract_bigrams
from editpulse.llm.toxicity import fit_toxicity, join_labels
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import DOCS_SCHEMA, insulting, prose, read_rows, write_rows
from tests.tables import create_dataframe

EXAMPLE_SCHEMA = "text string, toxic int"


def make_labeled_examples(
    rng: random.Random, count: int, make_toxic=insulting
) -> list[tuple[str, int]]:
    texts = [prose(rng, rng.randint(30, 120)) for _ in range(count)]
    return [
        (text, 0) if n % 5 else (make_toxic(rng, text), 1)
        for n, text in enumerate(texts)
    ]


def scores(spark, model, texts) -> list[float]:
    docs_df = create_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
    return [
        score
        for _, score in sorted(model.score(docs_df).select("doc_id", "score").collect())
    ]


def build_reference_bigram_models(rows: list[tuple[str, int]]):
    """Return a reference Kneser-Ney function for P(word | label, previous word), and the vocabulary."""
    bigrams, words, stems = [defaultdict(Counter) for _ in range(3)]
    for text, label in rows:
        for bigram in extract_bigrams([text])[0].tolist():
            bigrams[label, bigram >> 32][bigram % 2**32] += 1
    for (label, _), next_word_counts in bigrams.items():
        words[label].update(next_word_counts.keys())
    shared_words, shared_stems = Counter(), Counter()
    for label in (0, 1):
        for word, count in words[label].items():
            stems[label][word >> 12] += min(count, kneser_ney.WORD_DISCOUNT)
            shared_words[word] += min(count, kneser_ney.WORD_DISCOUNT)
        for stem, count in stems[label].items():
            shared_stems[stem] += min(count, kneser_ney.STEM_DISCOUNT)

    def interpolate(
        counts: Counter, key: int, discount: float, backoff_prob: float
    ) -> float:
        backoff_mass = sum(min(count, discount) for count in counts.values())
        discounted_count = max(counts[key] - discount, 0)
        return (
            (discounted_count + backoff_mass * backoff_prob) / counts.total()
            if counts
            else backoff_prob
        )

    def probability(label: int, prev_word: int, word: int) -> float:
        stem = word >> 12
        p = shared_stems[stem] / shared_stems.total()
        p = interpolate(stems[label], stem, kneser_ney.STEM_DISCOUNT, p)
        p *= shared_words[word] / (stems[0][stem] + stems[1][stem])
        p = interpolate(words[label], word, kneser_ney.WORD_DISCOUNT, p)
        return interpolate(bigrams[label, prev_word], word, kneser_ney.PAIR_DISCOUNT, p)

    return probability, list(shared_words)


def test_ratios_match_normalized_reference_distributions(spark, as_if_large):
    rows = [
        (f"{text} so it ends", label)
        for text, label in make_labeled_examples(random.Random(1), 20)
    ]
    rows += [("So be it, so be it.", 1)] * 7
    probability, vocabulary = build_reference_bigram_models(rows)
    query_bigrams = extract_bigrams(
        [rows[0][0], "so be so it", " ".join(reversed(rows[1][0].split()))]
    )[0]
    expected = [
        probability(1, *divmod(bigram, 2**32)) / probability(0, *divmod(bigram, 2**32))
        for bigram in query_bigrams.tolist()
    ]
    ratios = fit_ratios(create_dataframe(spark, rows, "text string, label int"))
    assert ratios.resident.by_level(query_bigrams)[0] == pytest.approx(
        expected, rel=1e-5
    )

    prev_word = int(extract_bigrams(["so"])[0][1]) >> 32
    assert sum(probability(1, prev_word, word) for word in vocabulary) == pytest.approx(
        1
    )


def test_classifies_held_out_sample_documents(spark, samples):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(samples / "sf0.1", "labels")
    }
    scored = collect_records(queries.toxicity_scores(spark, str(samples / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored)
    confusion_matrix = Counter(
        (labels.get(x["doc_id"]), x["predicted"]) for x in scored if x["held_out"]
    )
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 200 * confusion_matrix[0, 1]


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    sample_dir = samples / "sf0.001"
    baseline = collect_records(queries.toxicity_scores(spark, str(sample_dir)))
    held_out_ids = {row["doc_id"] for row in baseline if row["held_out"]}
    labels = read_rows(sample_dir, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    write_rows(tmp_path, "labels", flipped_labels, like=sample_dir)
    write_rows(
        tmp_path, "documents", read_rows(sample_dir, "documents"), like=sample_dir
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), baseline)


def test_handles_duplicate_examples_and_edge_case_texts(spark):
    rng = random.Random(2)
    rows = make_labeled_examples(rng, 400)
    rows += [rows[0]] * 200 + [(None, 0), ("", 0), ("xyrdle", None), ("xyrdle", 7)]
    train_df = create_dataframe(
        spark, [(*row, "clash") for row in rows], f"{EXAMPLE_SCHEMA}, label string"
    )
    model = fit_toxicity(train_df)

    long_text = prose(rng, 400_000)
    edge_cases = [(long_text, 0), (insulting(rng, long_text), 1), ("XYRDLE!", 1)]
    texts, labels = zip(*make_labeled_examples(rng, 100), *edge_cases)
    null_score, empty_score, punctuation_score, *text_scores = scores(
        spark, model, [None, "", " ?! ", *texts]
    )
    assert 0 < null_score == empty_score == punctuation_score < 0.5
    assert tuple(np.array(text_scores) >= 0.5) == labels

    insult_variant_score, unseen_word_score = scores(
        spark, model, ["ba zorgahead", "ba blockhead"]
    )
    assert insult_variant_score > 2 * unseen_word_score


def test_distributed_scoring_matches_broadcast_scoring(spark, monkeypatch, request):
    rng = random.Random(4)
    train_df = create_dataframe(spark, make_labeled_examples(rng, 100), EXAMPLE_SCHEMA)
    texts = (
        [text for text, _ in make_labeled_examples(rng, 20)]
        + [None, "", "unheard of"]
        + ["ba de"] * 30
    )
    rows = [
        (n % 50 or None, text, "clash", "clash") for n, text in enumerate(texts)
    ] * 2
    docs_df = create_dataframe(
        spark, rows, f"{DOCS_SCHEMA}, digest string, score string"
    )
    expected = collect_records(fit_toxicity(train_df).score(docs_df))

    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(kneser_ney, "RESIDENT_RATIOS", 0)
    monkeypatch.setattr(excerpts, "BLOCK_WORDS", 100)
    monkeypatch.setattr(excerpts, "BUCKET_RATIOS", 200)
    monkeypatch.setattr(excerpts, "REPLICA_WORDS", 150)
    model = fit_toxicity(train_df)
    assert model.ratios.resident is None
    assert len(expected) == len(rows)
    assert_same_rows(model.score(docs_df), expected)
    assert model.score(docs_df.limit(0)).collect() == []

    monkeypatch.setattr(excerpts, "FILTER_BITS", 1)
    assert_same_rows(model.score(docs_df), expected)


def test_block_receives_only_ratios_for_its_words(spark):
    def count_model_entries(model, bigrams, doc_indices):
        return pa.array(
            [[float(sum(map(len, model.levels.values())))]] * (doc_indices[-1] + 1)
        )

    ratios = fit_ratios(
        create_dataframe(
            spark, make_labeled_examples(random.Random(5), 50), "text string, label int"
        )
    )
    duplicates_df = spark.range(100).selectExpr(
        "unhex(hex(id)) AS digest", "repeat('ba ', 5000) AS text"
    )
    sizes = [
        row.scores[0]
        for row in score_with_distributed_lookup(
            ratios, duplicates_df, count_model_entries
        ).collect()
    ]
    # Each text has three distinct bigrams over two tokens, one of which is the end-of-text marker.
    assert len(sizes) == 100
    assert 0 < min(sizes) == max(sizes) <= 3 + 3 * 2 < ratios.size


def test_retains_rare_toxic_bigram_in_large_corpus(spark):
    filler_df = spark.range(60).selectExpr(
        "repeat('ba de ', 200000) AS text", "int(id % 2) AS label"
    )
    rare_df = create_dataframe(
        spark, [("you xyrdle", 1)] * 12, "text string, label int"
    )
    bigram = int(extract_bigrams(["you xyrdle"])[0][1])
    ratio_df = fit_ratios(filler_df.union(rare_df)).table.filter(
        f"level = 'pair' AND key = {bigram}"
    )
    assert ratio_df.first().ratio > 1


def test_detects_toxic_phrase_made_of_benign_words(spark):
    def add_threat(rng: random.Random, text: str) -> str:
        return f"go de {text} go de {prose(rng, 3)}"

    rng = random.Random(3)
    model = fit_toxicity(
        create_dataframe(
            spark, make_labeled_examples(rng, 1000, add_threat), EXAMPLE_SCHEMA
        )
    )
    texts, labels = zip(*make_labeled_examples(rng, 200, add_threat))
    assert np.mean((np.array(scores(spark, model, texts)) >= 0.5) == labels) > 0.93


def test_single_class_training_data_yields_zero_scores(spark):
    docs_df = create_dataframe(spark, [(1, "a"), (2, "b"), (None, "c")], DOCS_SCHEMA)
    labels_df = create_dataframe(
        spark, [(1, 0), (1, 1), (2, None), (None, 0)], "doc_id long, toxic int"
    )
    labeled_df = join_labels(docs_df, labels_df)
    assert list(map(tuple, labeled_df.collect())) == [(1, "a", 1)]
    assert scores(spark, fit_toxicity(labeled_df), ["a", None]) == [0, 0]
