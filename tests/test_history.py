"""Compare element history jobs that cannot be expressed in SQL with brute-force implementations."""

from collections import Counter

import pytest

from editpulse import jobs
from tests import brute_force
from tests.compare import assert_same_rows, query, collect_records
from tests.tables import append_file, version


def test_influence_rank_matches_brute_force_page_rank(spark, data_dir):
    history = query(data_dir, "FROM planet_history WHERE uid IS NOT NULL")
    authors = {
        (r["element_type"], r["id"], r["element_version"]): r["uid"] for r in history
    }
    edge_weights = Counter()
    weighted_in_degree = Counter()
    for (element_type, element_id, element_version), author in authors.items():
        next_author = authors.get(
            (element_type, element_id, element_version + 1), author
        )
        if next_author != author:
            edge_weights[next_author, author] += 1
            weighted_in_degree[author] += 1
    member_uids = {row["uid"] for row in query(data_dir, "FROM members")}
    scores = brute_force.page_rank(set(authors.values()), edge_weights, iterations=20)

    actual = collect_records(jobs.mapper_influence_rank(spark, data_dir))
    assert sum(row["score"] for row in actual) == pytest.approx(1)
    assert_same_rows(
        actual,
        [
            {
                "uid": uid,
                "score": score,
                "built_on": weighted_in_degree[uid],
                "is_member": uid in member_uids,
            }
            for uid, score in scores.items()
        ],
    )


def assert_frequent_tags_are_found(spark, data_dir) -> None:
    history = query(data_dir, "SELECT tags FROM planet_history")
    tag_counts = Counter(tag for row in history for tag in row["tags"].items())
    total = tag_counts.total()
    rows = collect_records(jobs.approx_frequent_tags(spark, data_dir, share=0.005))
    estimates_by_tag = {(row["tag_key"], row["tag_value"]): row for row in rows}

    assert len(estimates_by_tag) == len(rows)
    assert estimates_by_tag.keys() >= {
        tag for tag, count in tag_counts.items() if count >= 0.005 * total
    }
    for tag, row in estimates_by_tag.items():
        assert tag_counts[tag] >= 0.0025 * total
        assert row["uses_estimate"] == pytest.approx(
            tag_counts[tag], abs=0.0025 * total
        )
        assert row["total_uses"] == total


def test_finds_frequent_tags(spark, data_dir):
    assert_frequent_tags_are_found(spark, data_dir)


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    edge_case_tags = [{"a:b": "c"}, {"a": "b:c"}, {"": "1:x"}, {"x": ""}, {"地図": "🗺"}]
    for start in range(0, 60_000, 15_000):
        rare_tags = [
            {"name": f"Made-up Street {n}"} for n in range(start, start + 14_000)
        ]
        elements = enumerate(
            edge_case_tags * 75 + [{"nearly": "often"}] * 35 + rare_tags, start
        )
        append_file(
            tmp_path,
            "planet_history",
            [version(element_id, 1, tags=tags) for element_id, tags in elements],
        )
    assert_frequent_tags_are_found(spark, str(tmp_path))
