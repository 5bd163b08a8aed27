"""Test secret scanning against Python regexes. All keys are fake, generated with a seeded RNG."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from editpulse.llm import queries
from editpulse.llm.randomness import ENCODINGS, run_randomness_tests, filter_by_fdr
from editpulse.llm.secret_scan import find_secrets, redact
from tests.compare import physical_plan
from tests.llm.corpus import DOCS_SCHEMA, prose, read_rows
from tests.tables import create_dataframe

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

NON_SECRET_TEXT = """
    internationalization Donaudampfschifffahrtsgesellschaft getUserAccountSettingsByName
    MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS usr/local/share/doc/examples a-long-title-of-a-blog-post-2024
    00000000000000000000000 01234567890123456789012345 abcdefghijklmnopqrstuvwxyz0123456789
    Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1 ------------------------ test_reading_version_2_files
    docs/getUserAccountSettingsByName/index wiki/Donaudampfschifffahrtsgesellschaft
""".split()


def find_expected_spans(text: str | None, with_names: bool = False) -> list[tuple]:
    spans = [
        (*match.span(0 if with_names else group), kind)
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def evaluate_expression(spark, texts, expression) -> list:
    rows = (
        create_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
        .select("doc_id", expression)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def test_known_pattern_spans_match_python_regex(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "Z9" * 4,
        "😀",
    ]
    fragments += ["0af" * 7, "x", "é", "\n", " ", "abc.def-", "token=", "token=ab"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(600)]
    texts += [
        None,
        "é token=abcdefgh " * 20_000,
        prose(rng, 300_000) + " AKIA" + "Q" * 12,
    ]
    for text, spans in zip(
        texts, evaluate_expression(spark, texts, find_secrets("text"))
    ):
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == find_expected_spans(text)
        assert [span.start for span in spans] == sorted(span.start for span in spans)


def test_sample_scan_matches_digests_without_false_positives(spark, samples):
    scan_df = queries.secret_scan(spark, str(samples / "sf0.1"))
    assert not re.search("Python|Exchange", physical_plan(scan_df))
    rows_by_id = {row.doc_id: row for row in scan_df.collect()}
    for doc in read_rows(samples / "sf0.1", "documents"):
        spans, row = (
            find_expected_spans(doc["text"], with_names=True),
            rows_by_id[doc["doc_id"]],
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        kind_counts = Counter(kind for _, _, kind in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind, *_ in SECRET_PATTERNS] == [
            kind_counts[kind] for kind, *_ in SECRET_PATTERNS
        ]
        assert bool(row.spans) == bool(spans)


def test_scan_includes_key_name_in_assignment_span(spark, tmp_path):
    # These credentials are fake.
    cases = {
        None: "",
        "password = 1234567": "",
        "token=abcdefgh": "assign:0:14",
        '😀 "API_Key" : "abc.def-g"': "assign:3:24",
        "token=short secret=token=abc": "assign:12:28",
        f"token={'0' * 32}": "assign:0:38,hex:6:38",
        f"{'0' * 32}apikey={'1' * 32}": "hex:0:33,assign:32:71,hex:39:71",
        f"AKIA{'B' * 12}TOKEN:AKIA{'B' * 12}": "access:0:21,assign:16:38,access:22:38",
    }
    create_dataframe(spark, enumerate(cases), DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    for row, serialized_spans in zip(rows, cases.values(), strict=True):
        assert row.spans == serialized_spans
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind, *_ in SECRET_PATTERNS
        )


@pytest.mark.parametrize("length, recall", [(24, 0.9), (48, 0.99)])
def test_detects_random_keys_in_every_encoding(spark, length, recall):
    rng = random.Random(2)
    alphabets = [alphabet for _, alphabet in ENCODINGS] + [ENCODINGS[-1][1][:-2] + "-_"]
    texts = [
        f"é {''.join(rng.choices(alphabet, k=length))}."
        for alphabet in alphabets
        for _ in range(100)
    ]
    detections = evaluate_expression(spark, texts, find_secrets("text"))
    assert sum(
        (2, 2 + length, "random") in spans for spans in detections
    ) >= recall * len(texts)


@pytest.mark.parametrize(
    "before", ["é key-", "https://example.com/services/incoming/hooks/team/"]
)
def test_detects_keys_after_prefix_or_path(spark, before):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for _, alphabet in ENCODINGS[:-1]
        for _ in range(50)
    ]
    texts = [f"{before}{key}." for key in keys]
    redacted = evaluate_expression(
        spark, texts, redact(F.col("text"), find_secrets("text"))
    )
    remaining_prefixes = [text.removesuffix("[SECRET].") for text in redacted]
    assert sum(map(before.startswith, remaining_prefixes)) >= 0.95 * len(keys)


def test_ignores_long_words_identifiers_and_predictable_sequences(spark):
    texts = [*NON_SECRET_TEXT, "thisIsAVeryLongName1" * 10_000]
    detections = evaluate_expression(spark, texts, find_secrets("text"))
    assert [text for text, spans in zip(texts, detections) if spans] == []


def test_randomness_statistics_match_formulas(spark):
    token = "3fa9c0ffee1700d4b2e85"
    [stats] = evaluate_expression(spark, [token], run_randomness_tests(F.col("text")))
    n = len(token)
    z_scores = [(int(x, 16) - 7.5) / math.sqrt(255 / 12) for x in token]
    chi_squared = sum(
        (token.count(x) - n / 16) ** 2 / (n / 16) for x in string.hexdigits[:16]
    )
    runs = 1 + sum(a * b < 0 for a, b in pairwise(z_scores))
    excess_digits = sum(map(str.isdigit, token)) - n * 10 / 16
    assert stats.asDict() == pytest.approx(
        {
            "symbols": ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135)
            / math.sqrt(2 / 135),
            "classes": excess_digits**2 / (n * 10 / 16)
            + excess_digits**2 / (n * 6 / 16),
            "runs": (runs - (n + 1) / 2) / math.sqrt((n - 1) / 4),
            "serial": sum(a * b for a, b in pairwise(z_scores)) / math.sqrt(n - 1),
        }
    )


def test_fdr_filter_uses_step_up_procedure(spark):
    cases = [[], [0.04], [0.04, 0.9], [0.9, 0.03, 0.035, 0.02]]
    df = create_dataframe(
        spark,
        [([(p,) for p in p_values],) for p_values in cases],
        "tests array<struct<p double>>",
    )
    actual = df.select(filter_by_fdr(F.col("tests"), 0.05)["p"]).collect()
    assert [row[0] for row in actual] == [[], [0.04], [], [0.02, 0.03, 0.035]]


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "a" * 32: "[SECRET]",
        f"😀 token=X{'0' * 32}Y{'1' * 32}Z, AKIA{'B' * 16}": "😀 token=[SECRET], [SECRET]",
        f"{'f' * 32}AKIA{'B' * 16}\n": "[SECRET]\n",
    }
    redacted = evaluate_expression(
        spark, cases, redact(F.col("text"), find_secrets("text"))
    )
    assert redacted == list(cases.values())
    assert not any(evaluate_expression(spark, cases.values(), find_secrets("text")))
