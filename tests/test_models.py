"""Tests for model accuracy on held-out data and for target leakage."""

import random
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse import defaults, jobs
from editpulse.models import anomalies, reviews
from editpulse.models.segments import SHARES
from editpulse.sources.tables import read_tables
from tests import brute_force
from tests.compare import assert_same_rows, run_sql_definition, query, collect_records
from tests.tables import make_changeset, make_member, stat, version, write_tables


@pytest.fixture(scope="module")
def large_sample(samples) -> str:
    return str(samples / "sf0.1")


def get_changesets_by_user(data_dir) -> dict[int, list[dict]]:
    groups = brute_force.group_rows(run_sql_definition(data_dir, "edits"), "uid")
    return {uid: rows for (uid,), rows in groups.items()}


def test_newcomer_cohort_and_return_labels(spark, data_dir):
    expected = []
    for uid, rows in get_changesets_by_user(data_dir).items():
        first_day = min(row["edit_day"] for row in rows)
        returned = any(90 <= (row["edit_day"] - first_day).days <= 364 for row in rows)
        if date(2017, 10, 20) <= first_day <= date(2023, 10, 20):
            expected.append({"uid": uid, "first_day": first_day, "returned": returned})

    actual = collect_records(
        jobs.newcomer_return_model(spark, data_dir, first=date(2017, 10, 20))
    )
    assert expected
    assert all(0 <= row.pop("probability") <= 1 for row in actual)
    assert_same_rows(actual, expected)


def test_newcomer_model_meets_minimum_auc(spark, large_sample):
    predictions = collect_records(jobs.newcomer_return_model(spark, large_sample))
    positive_scores = [row["probability"] for row in predictions if row["returned"]]
    negative_scores = [row["probability"] for row in predictions if not row["returned"]]
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.6
    )


def test_newcomer_scores_ignore_gender_and_activity_after_first_month(spark, tmp_path):
    def make_activity(
        uid: int, first_day: date, day_offsets: list[int], **columns
    ) -> list[dict]:
        return [
            stat(uid, first_day + timedelta(offset), **columns)
            for offset in day_offsets
        ]

    rows = make_activity(100, date(2022, 1, 1), [0, 29], gender=None)
    rows += make_activity(101, date(2022, 1, 1), [0, 29, 30, 31, 90], gender="male")
    for uid in range(20):
        rows += make_activity(uid, date(2020, 1, 1), [0, 5, 9, 100] if uid % 2 else [0])

    predictions_df = jobs.newcomer_return_model(
        spark, write_tables(tmp_path, daily_stats=rows)
    )
    churned, retained = collect_records(predictions_df.orderBy("uid"))
    assert (churned["returned"], retained["returned"]) == (False, True)
    assert churned["probability"] == retained["probability"]


def test_newcomer_model_handles_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, daily_stats=[stat(1, date(2022, 6, 1))])
    [newcomer] = jobs.newcomer_return_model(spark, data_dir).collect()
    assert newcomer.probability == 0.5


def test_forecast_days_and_baseline(spark, data_dir):
    edits_by_day = brute_force.group_rows(
        run_sql_definition(data_dir, "edits"), "edit_day"
    )
    date_range = [
        defaults.FORECAST_START + timedelta(offset) for offset in range(-56, 56)
    ]
    user_counts = [
        len({row["uid"] for row in edits_by_day[(day,)]}) for day in date_range
    ]

    actual = collect_records(jobs.daily_mappers_forecast(spark, data_dir))
    assert all(0 <= row.pop("forecast") < 1e6 for row in actual)
    baseline = fmean(user_counts[:56])
    expected = [
        {"day": day, "users": n, "baseline": baseline}
        for day, n in zip(date_range, user_counts)
    ]
    assert_same_rows(actual, expected[56:])


def test_forecast_outperforms_baseline(spark, large_sample):
    forecasts = collect_records(jobs.daily_mappers_forecast(spark, large_sample))

    def compute_mae(prediction_col: str) -> float:
        return fmean(abs(row[prediction_col] - row["users"]) for row in forecasts)

    assert compute_mae("forecast") <= 0.85 * compute_mae("baseline")


def test_forecast_does_not_use_future_data(spark, samples, tmp_path):
    full_data_dir = str(samples / "sf0.01")
    training_rows = query(
        full_data_dir, f"FROM daily_stats WHERE edit_day < '{defaults.FORECAST_START}'"
    )
    actual_df = jobs.daily_mappers_forecast(
        spark, write_tables(tmp_path, daily_stats=training_rows)
    )
    expected_df = jobs.daily_mappers_forecast(spark, full_data_dir)
    assert_same_rows(
        actual_df.drop("users"), collect_records(expected_df.drop("users"))
    )


def test_segment_profiles(spark, data_dir):
    expected = [
        {"uid": uid}
        | {share: sum(r[name] for r in rows) / total for share, name in SHARES.items()}
        for uid, rows in get_changesets_by_user(data_dir).items()
        if (total := sum(row["all_feats"] for row in rows))
    ]
    actual = collect_records(jobs.mapper_segments(spark, data_dir))
    assert all(1 <= row.pop("segment") <= 6 for row in actual)
    assert_same_rows(actual, expected)


def test_segments_meet_minimum_explained_variance(spark, large_sample):
    def sum_squared_errors(mappers: list[dict]) -> float:
        profiles = [[mapper[share] for share in SHARES] for mapper in mappers]
        centroid = brute_force.mean_point(profiles)
        return sum(
            brute_force.squared_distance(profile, centroid) for profile in profiles
        )

    all_mappers = collect_records(jobs.mapper_segments(spark, large_sample))
    segments = brute_force.group_rows(all_mappers, "segment").values()
    assert sum(map(sum_squared_errors, segments)) <= 0.55 * sum_squared_errors(
        all_mappers
    )


def test_equal_profiles_share_a_segment(spark, tmp_path):
    rows = [stat(uid, new_features=uid) for uid in range(4)]
    actual = jobs.mapper_segments(
        spark, write_tables(tmp_path, daily_stats=rows)
    ).collect()
    assert {row.uid: row.segment for row in actual} == {1: 1, 2: 1, 3: 1}


def test_every_member_changeset_gets_a_score(spark, data_dir):
    actual = collect_records(jobs.unusual_changesets(spark, data_dir))
    expected = run_sql_definition(data_dir, "member_changesets")
    assert sorted(row["id"] for row in actual) == sorted(row["id"] for row in expected)
    assert all(
        row["score"] >= 0 and row["unusual"] == bool(row["reason"]) for row in actual
    )


def test_distinguishes_injected_anomalies_from_manual_edits(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    changesets, history, expected_reasons = [], [], {}

    def add_changeset(
        uid: int, offset_hours: float, created: int, deleted: int, reason: str | None
    ) -> None:
        changeset_id = len(changesets)
        created_at = start + timedelta(hours=offset_hours)
        changesets.append(
            make_changeset(
                changeset_id, uid, created_at=created_at, num_changes=created + deleted
            )
        )
        for visible in [True] * created + [False] * deleted:
            history.append(
                version(
                    len(history), changeset_id, 1 if visible else 2, visible=visible
                )
            )
        expected_reasons[changeset_id] = reason

    for _ in range(400):
        uid, offset_hours = rng.randrange(30), rng.uniform(0, 99)
        add_changeset(uid, offset_hours, rng.randint(1, 20), rng.randrange(3), None)
    for step in range(300):
        add_changeset(30, step / 300, 1, 0, "bot")
    for step in range(96):
        add_changeset(31, step / 4, 1, 0, "bot")
    for step in range(48):
        add_changeset(32, 9 + step / 6, 15, 0, None)
    add_changeset(1, 200, 5000, 0, "bulk_import")
    add_changeset(2, 200, 0, 800, "mass_deletion")

    members = [make_member(uid) for uid in range(33)]
    data_dir = write_tables(
        tmp_path, changesets=changesets, planet_history=history, members=members
    )
    scored_df = jobs.unusual_changesets(spark, data_dir)
    assert dict(scored_df.select("id", "reason").collect()) == expected_reasons


@pytest.fixture(scope="module")
def reviewed(spark, large_sample) -> tuple[DataFrame, DataFrame]:
    """Return the activity features and review labels for the reviewed changesets."""
    table_names = "reviewed_changesets", "reviewed_history", "changeset_reviews"
    *source_dfs, verdicts_df = read_tables(spark, large_sample, *table_names)
    return anomalies.build_activity_features(*source_dfs), verdicts_df


def agreement_rate_by_label(
    predictions_df: DataFrame, verdicts_df: DataFrame
) -> dict[str, float]:
    """Return the fraction of changesets with a matching prediction (recall) per review verdict."""
    labels_df = (
        verdicts_df.selectExpr("changeset AS id", "verdict AS said").dropna().distinct()
    )
    grouped_by_label = predictions_df.join(labels_df, "id").groupBy("said")
    return dict(grouped_by_label.agg(F.expr("avg(int(said = verdict))")).collect())


def test_anomaly_detection_meets_minimum_recall_on_moderator_labels(reviewed):
    features_df, verdicts_df = reviewed
    verdict_col = F.expr("replace(nvl(reason, 'fine'), 'bulk_')")
    recall = agreement_rate_by_label(
        anomalies.score(features_df, 3.0).withColumn("verdict", verdict_col),
        verdicts_df,
    )
    assert recall["fine"] > 0.97 and min(recall["bot"], recall["mass_deletion"]) > 0.8


def test_verdict_model_generalizes_to_held_out_accounts(reviewed):
    features_df, verdicts_df = reviewed
    is_test = F.expr("pmod(hash(uid), 4) = 0")
    predictions_df = reviews.predict_verdicts(
        features_df.filter(~is_test), verdicts_df, features_df.filter(is_test)
    )
    recall = agreement_rate_by_label(predictions_df, verdicts_df)
    assert len(recall) == 4 and recall["fine"] > 0.95 and min(recall.values()) > 0.8
