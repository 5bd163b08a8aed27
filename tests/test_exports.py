"""Tests that exported files can be read by external consumers without Spark."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from editpulse import jobs
from editpulse.sinks.files import write_csv, write_json_array
from editpulse.storage.location import Location
from tests import awkward, brute_force
from tests.compare import assert_same_rows, run_sql_definition, collect_records
from tests.tables import create_dataframe, make_rectangle, stat, write_tables


def read_csv(path: Path) -> list[dict]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def read_json(path: Path):
    return json.loads(path.read_bytes())


def read_layer(layer_dir: Path) -> list[dict]:
    parts = layer_dir.glob("part-*")
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def features_to_rows(features: list[dict]) -> list[dict]:
    assert {(f["type"], f["geometry"]["type"]) for f in features} == {
        ("Feature", "Point")
    }
    positions = (
        dict(zip(("lon", "lat"), f["geometry"]["coordinates"])) for f in features
    )
    return [
        feature["properties"] | position
        for feature, position in zip(features, positions)
    ]


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def sort_rows(rows: list[dict], *keys: str) -> list[dict]:
    """Sort rows by the given keys with nulls last, comparing strings by code point."""
    return sorted(rows, key=lambda row: [(row[key] is None, row[key]) for key in keys])


def stringify_values(rows: list[dict]) -> list[dict]:
    return [{name: str(value) for name, value in row.items()} for row in rows]


def assert_same_rows_in_order(actual: list[dict], expected: list[dict]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert_same_rows([actual_row], [expected_row])


def test_dashboard_files_match_sql_definitions(
    spark, awkward_dir, tmp_path, as_if_large
):
    output_dir = tmp_path / "not/there/yet"
    jobs.dashboard_export(spark, awkward_dir, output=str(output_dir))

    daily_rows = sort_rows(run_sql_definition(awkward_dir, "daily_activity"), "day")
    assert read_csv(output_dir / "daily_activity.csv") == stringify_values(daily_rows)

    chapter_map = read_json(output_dir / "daily_chapter_activity.geojson")
    points = sort_rows(
        run_sql_definition(awkward_dir, "daily_chapter_activity"),
        "date",
        "chapter",
        "quadkey",
    )
    assert chapter_map["type"] == "FeatureCollection"
    assert_same_rows_in_order(features_to_rows(chapter_map["features"]), points)

    layers_dir = output_dir / "aggregated_by_zoom"
    for (zoom,), weekly_rows in brute_force.group_rows(
        run_sql_definition(awkward_dir, "tile_weekly"), "zoom"
    ).items():
        actual = features_to_rows(read_layer(layers_dir / f"z{zoom}_weekly.geojsonseq"))
        assert_same_rows(actual, drop_columns(weekly_rows, "zoom", "uid", "quadkey"))
    actual = features_to_rows(read_layer(layers_dir / "z15_daily.geojsonseq"))
    assert_same_rows(actual, run_sql_definition(awkward_dir, "point_daily"))


def test_bbox_export_writes_closed_ring_and_keeps_null_chapter(spark, tmp_path):
    row = stat(
        day=date(1970, 1, 2), lon=30, lat=10, reach=1, chapter_id=None, new_highways=4
    )
    jobs.bbox_daily(
        spark, write_tables(tmp_path, daily_stats=[row]), output=str(tmp_path)
    )
    counts = {"all_feats": 1, "amenities": 0, "buildings": 0, "highways": 4}
    ring = [list(corner) for corner in make_rectangle(29, 9, 31, 11)]
    assert read_layer(tmp_path / "aggregated_by_zoom/z15_daily_bboxes.geojsonseq") == [
        {
            "type": "Feature",
            "properties": {"chapter_id": None, "timestamp": 86_400, **counts},
            "geometry": {"type": "Polygon", "coordinates": [ring]},
        }
    ]


def test_rerun_overwrites_only_exported_files(spark, awkward_dir, tmp_path):
    unrelated_file = tmp_path / "aggregated_by_zoom/notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    jobs.dashboard_export(spark, awkward_dir, ds="2024-06-09", output=str(tmp_path))
    report_df = jobs.dashboard_export(
        spark, awkward_dir, ds="latest", output=str(tmp_path)
    )

    assert_same_rows(report_df, run_sql_definition(awkward_dir, "dashboard_export"))
    assert unrelated_file.read_text() == "keep"
    assert not list(tmp_path.glob("staging-*"))


def test_refuses_to_overwrite_directory_with_unrelated_files(
    spark, awkward_dir, tmp_path
):
    unrelated_file = tmp_path / "aggregated_by_zoom/z15_daily.geojsonseq/notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError, match="would lose notes.txt"):
        jobs.point_daily(spark, awkward_dir, output=str(tmp_path))
    assert unrelated_file.read_text() == "keep"


def test_workshop_export_sorts_by_quadkey_and_omits_it(spark, awkward_dir, tmp_path):
    jobs.workshop_chapter_export(spark, awkward_dir, output=str(tmp_path))
    features = read_json(tmp_path / "daily_chapter_activity_workshop.geojson")[
        "features"
    ]
    points = sort_rows(
        run_sql_definition(awkward_dir, "daily_chapter_activity"),
        "date",
        "chapter",
        "quadkey",
    )
    recent = [point for point in points if point["date"] >= "2023-01-01"]
    assert_same_rows_in_order(
        drop_columns(features_to_rows(features), "mappers"),
        drop_columns(recent, "quadkey"),
    )


def test_numbers_page_files_match_sql_definitions(
    spark, awkward_dir, tmp_path, as_if_large
):
    jobs.numbers_page_export(spark, awkward_dir, output=str(tmp_path))

    jsonp = (tmp_path / "chapters_and_uids.jsonp").read_text(encoding="utf-8")
    chapters = sort_rows(
        run_sql_definition(awkward_dir, "chapters_index"), "chapter", "chapter_id"
    )
    for chapter in chapters:
        chapter["Chapter Name"] = chapter.pop("chapter_name")
    assert jsonp.startswith("var chapters = [")
    assert json.loads(jsonp.removeprefix("var chapters = ")) == chapters

    series = sort_rows(run_sql_definition(awkward_dir, "monthly_activity"), "month")
    for row in series:
        row["month"] = (row["month"] - date(1970, 1, 1)).days * 86_400_000
    for (period,), monthly_rows in brute_force.group_rows(series, "period").items():
        assert read_json(tmp_path / f"monthly_activity_{period}.json") == drop_columns(
            monthly_rows, "period"
        )

    ranking = sort_rows(
        run_sql_definition(awkward_dir, "top_edited_countries"), "month", "rank"
    )
    assert read_json(tmp_path / "top_edited_countries.json") == [
        {
            "month": str(month),
            "top_countries": [[r["edit_country"], r["all_feats"]] for r in rows],
        }
        for (month,), rows in brute_force.group_rows(ranking, "month").items()
    ]


@pytest.mark.parametrize("form", ["csv", "json"])
def test_edge_case_strings_round_trip(spark, tmp_path, form):
    # Synthetic strings that could be mistaken for CSV or JSON syntax.
    edge_cases = [
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "a\r\nb",
        "\n",
        "\t",
        "#a",
        ",",
        "[",
        "null",
        "🗺",
    ]
    rows = [
        (text, index)
        for index, text in enumerate([*awkward.TEXTS, *edge_cases, "x" * 50_000])
    ]
    df = create_dataframe(spark, rows, "text string, n int")
    target = Location(spark, tmp_path / "texts")
    export = (
        write_csv(df, target, ["n"]) if form == "csv" else write_json_array(df, target)
    )
    assert_same_rows(export.read(), collect_records(df))


def test_json_array_preserves_order_across_partitions(spark, tmp_path):
    target = Location(spark, tmp_path / "numbers.json")
    write_json_array(spark.range(0, 500, numPartitions=25).filter("id >= 45"), target)
    assert read_json(tmp_path / "numbers.json") == [{"id": n} for n in range(45, 500)]
    write_json_array(spark.range(0), target)
    assert read_json(tmp_path / "numbers.json") == []


@pytest.mark.parametrize("concatenates", [False, True])
def test_json_array_part_files_are_copied_at_most_once(
    spark, tmp_path, monkeypatch, concatenates
):
    copied_names = []

    def spy_copy_from(
        target: Location, sources: list, original_copy=Location._copy_from
    ) -> None:
        copied_names.extend(source.name[:10] for source, _ in sources)
        original_copy(target, sources)

    monkeypatch.setattr(Location, "_copy_from", spy_copy_from)
    if concatenates:
        # The raw local file system (no checksums) supports concat, as HDFS does.
        raw_fs = Location(spark, tmp_path)._filesystem.getRawFileSystem()
        monkeypatch.setattr(Location, "_filesystem", property(lambda _: raw_fs))
    write_json_array(spark.range(0, 30, 1, 3), Location(spark, tmp_path / "ids.json"))
    assert read_json(tmp_path / "ids.json") == [{"id": n} for n in range(30)]
    parts = ["part-00000", "part-00001", "part-00002"]
    assert copied_names == (parts[:1] if concatenates else ["open", *parts, "close"])
