"""Tests for invariants that must hold for any input, independent of the SQL definitions."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from editpulse import jobs
from editpulse.sources.schemas import COUNTERS
from tests import awkward
from tests.compare import assert_same_rows, collect_records
from tests.tables import make_changeset, make_member, version, write_tables


def test_daily_rollup_matches_hand_computed_values(spark, tmp_path):
    untagged_node = {"element_type": "node", "tags": {}}
    changesets = [
        make_changeset(
            1, lon=0.001, lat=0, tags={"hashtags": "#b;#a", "created_by": "Sketcher 2"}
        ),
        make_changeset(
            2, lon=0.001, lat=0, tags={"hashtags": "#a", "created_by": "Sketcher 3"}
        ),
        make_changeset(3, lon=0.005, lat=0, num_changes=7),
        make_changeset(4, lon=0.009, lat=0),
        make_changeset(5, reach=9),
        make_changeset(6, uid=99),
        make_changeset(7, created_at=datetime(2015, 1, 1)),
    ]
    history = [
        version(1, 1, tags={"building": "yes", "amenity": "school"}),
        version(2, 1, **untagged_node),
        version(3, 2, number=2, tags={"highway": "path"}),
        version(4, 2, number=2, **untagged_node),
        version(5, 3, number=3, visible=False, **untagged_node),
        version(6, 4, **untagged_node),
        *(version(10 + changeset_id, changeset_id) for changeset_id in (5, 6, 7)),
    ]
    members = [make_member(chapter_lon=1.003, chapter_lat=0.0)]
    data_dir = write_tables(
        tmp_path, changesets=changesets, planet_history=history, members=members
    )

    [row] = collect_records(jobs.daily_rollup(spark, data_dir))
    assert {name: row[name] for name in COUNTERS if row[name]} == {
        "new_buildings": 1,
        "new_amenities": 1,
        "new_features": 1,
        "edited_highways": 1,
        "edited_features": 1,
        "edited_vertices": 1,
        "edited_elements": 3,
        "deleted_elements": 1,
        "deleted_nodes": 1,
    }
    assert (row["edit_day"], row["quadkey"]) == (date(2024, 5, 1), "300000000000000")
    assert (row["sample_changeset_ids"], row["sum_edits"]) == ([1, 2, 3], 9)
    assert (row["hashtags"], row["tools"]) == (["#a", "#a", "#b"], {"Sketcher": 2})
    assert (row["centroid_lon"], row["km_to_university"]) == pytest.approx(
        (0.003, 111.1951)
    )


@pytest.fixture(scope="module")
def restated_dir(tmp_path_factory) -> str:
    """Write the edge-case dataset with duplicated rows, reversed rings and uppercase genders."""
    tables = awkward.tables()
    uppercased_stats = [
        r | {"gender": r["gender"] and r["gender"].upper()}
        for r in tables["daily_stats"]
    ]
    reversed_countries = [
        c | {"rings": [ring[::-1] for ring in c["rings"][::-1]]}
        for c in tables["countries"]
    ]
    overrides = {
        "daily_stats": uppercased_stats * 2,
        "members": tables["members"] * 2,
        "countries": reversed_countries,
    }
    return write_tables(tmp_path_factory.mktemp("restated"), **(tables | overrides))


@pytest.mark.parametrize(
    ("job", "doubled"),
    [
        (jobs.daily_rollup, []),
        (jobs.chapter_footprints, []),
        (jobs.median_distance_by_continent, []),
        (jobs.monthly_gender_wide, []),
        (jobs.approx_mappers_by_tile, ["row_count"]),
        (jobs.tile_daily, ["all_feats"]),
        (jobs.edits_per_country, ["features_edited"]),
    ],
)
def test_duplicated_and_reformatted_input_changes_only_sums(
    spark, awkward_dir, restated_dir, job, doubled
):
    expected_df = job(spark, awkward_dir).withColumns(
        {name: F.col(name) * 2 for name in doubled}
    )
    assert_same_rows(job(spark, restated_dir), collect_records(expected_df))


def test_dashboard_feature_totals_reconcile_with_rollup(spark, awkward_dir, tmp_path):
    yearly_totals = jobs.snapshot_first_load(
        spark, awkward_dir, output=str(tmp_path)
    ).collect()
    export_report = jobs.dashboard_export(spark, str(tmp_path), ds="latest").collect()
    total_features = sum(
        row.new_features + row.edited_features for row in yearly_totals
    )
    assert [row.all_feats for row in export_report] == [total_features] * 6


def test_rolling_averages_match_pandas(spark, samples):
    data_dir = samples / "sf0.01"
    stats_pdf = pd.read_parquet(data_dir / "daily_stats.parquet")
    stats_pdf = stats_pdf[(stats_pdf.ds == "2024-10-20") & stats_pdf.centroid.notna()]

    expected_daily = (
        stats_pdf.groupby("edit_day")
        .chapter_id.nunique()
        .rolling(8, min_periods=1)
        .mean()
    )
    actual_daily = (
        jobs.daily_activity(spark, str(data_dir)).toPandas().chapters_rolling_avg
    )
    assert list(actual_daily) == pytest.approx(list(expected_daily))

    months = pd.to_datetime(stats_pdf.edit_day).dt.to_period("M")
    expected_monthly = stats_pdf.uid.groupby(months).nunique().rolling(7).mean()
    actual_monthly = (
        jobs.monthly_rolling_participation(spark, str(data_dir))
        .orderBy("month")
        .toPandas()
    )
    assert list(actual_monthly.mappers_rolling_avg) == pytest.approx(
        list(expected_monthly), nan_ok=True
    )
