"""Tests for the URL trie against brute-force rule matching."""

import random

import pytest

from editpulse.llm import definitions, queries, urls
from editpulse.llm.urls import build_trie, apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.corpus import query_table
from tests.tables import create_dataframe


def test_url_filter_matches_sql_on_sample(spark, samples):
    expected = query_table(samples / "sf0.1", "pages", definitions.URL_VERDICTS)
    assert len({row["rule"] for row in expected}) == 6
    assert_same_rows(queries.url_filter(spark, str(samples / "sf0.1")), expected)


def test_applies_longest_matching_rule_and_prefers_block_on_ties(spark):
    rng = random.Random(1)

    def generate_address() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("ab/", k=6)))[: rng.randint(0, 7)]

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(150)]
    addresses = [generate_address() for _ in range(2000)]
    expected = []
    for host, path in addresses:
        matches = [
            (len(domain + path_prefix), verdict, len(domain), domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, _, rule = max(matches, default=(0, "block", 0, None))
        expected.append({"host": host, "path": path, "rule": rule, "verdict": verdict})
    pages_df = create_dataframe(
        spark, [(f"http://{host}{path}",) for host, path in addresses], "url string"
    )
    url_rules = [
        (verdict, domain + path_prefix) for verdict, domain, path_prefix in rules
    ]
    assert_same_rows(
        apply_url_rules(pages_df, url_rules, default="block").drop("url"), expected
    )


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    long_path = "/en/1" + "/x" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "HTTP://É.Example.ORG/es/#/x": (
            "É.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "://notexample.org/es/\n": ("notexample.org", "/es/\n", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
    }
    pages_df = create_dataframe(
        spark, [(url, 1, 2) for url in cases] * 2, "url string, Host int, match int"
    )
    actual = apply_url_rules(pages_df, queries.URL_RULES).collect()
    assert (
        list(map(tuple, actual))
        == [(url, 2, *result) for url, result in cases.items()] * 2
    )


def test_rejects_invalid_and_oversized_rule_lists(monkeypatch):
    with pytest.raises(ValueError, match="Not a rule"):
        build_trie([("deny", "example.org/")])
    monkeypatch.setattr(urls, "MAX_NODES", 50)
    with pytest.raises(ValueError, match="too many"):
        build_trie(("block", f"site{number}.org/") for number in range(50))
