"""Tests for the command-line interface."""

import inspect
import json
from datetime import date

import pytest

from editpulse import cli, jobs
from editpulse.sources.boundaries import ADMIN_ATTRIBUTES
from editpulse.sources.tables import read_table
from tests import awkward
from tests.compare import assert_same_rows, run_sql_definition, collect_records


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command in the test Spark session and reads its saved result."""

    def run_command(*args):
        cli.main([*map(str, args), "--save", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"usage: editpulse {name}" in capsys.readouterr().out


def test_every_option_has_help_text():
    signatures = (
        list(inspect.signature(job).parameters) for job in cli.COMMANDS.values()
    )
    assert {name for names in signatures for name in names[2:]} == set(cli.OPTION_HELP)


def test_passes_options_to_job(spark, awkward_dir, run):
    options = "--ds 2024-06-09 --start 2023-01-01 --count 2".split()
    expected_df = jobs.top_countries_by_new_features(
        spark, awkward_dir, ds="2024-06-09", start=date(2023, 1, 1), count=2
    )
    assert_same_rows(
        run("top_countries_by_new_features", awkward_dir, *options),
        collect_records(expected_df),
    )


def test_sql_command_registers_tables_and_job_views(awkward_dir, run):
    query = "SELECT id FROM changesets JOIN enriched_changesets USING (id)"
    result_df = run(
        "sql", awkward_dir, "--query", query, "--views", "enriched_changesets"
    )
    assert result_df.count() == len(
        run_sql_definition(awkward_dir, "enriched_changesets")
    )


def test_reads_stored_table_from_directory(spark, awkward_dir, tmp_path, run):
    jobs.roster_upsert(spark, awkward_dir, output=str(tmp_path))
    roster_df = run("stored_table", tmp_path, "--name", "roster")
    assert_same_rows(roster_df, run_sql_definition(awkward_dir, "roster_upsert"))


def test_rejects_non_date_snapshot_name(awkward_dir, run):
    with pytest.raises(ValueError):
        run("snapshot_extract", awkward_dir, "--ds", "../elsewhere")


def test_rejects_unknown_snapshot_before_writing_output(awkward_dir, tmp_path, run):
    with pytest.raises(LookupError, match="no snapshot 2024-10-02"):
        run("dashboard_export", awkward_dir, "--ds", "2024-10-02", "--output", tmp_path)
    assert not list(tmp_path.iterdir())


def test_countries_round_trip_through_geojson(spark, tmp_path, run):
    def to_geojson_feature(country: dict) -> dict:
        rings = [
            [[point["lon"], point["lat"]] for point in ring]
            for ring in country["rings"]
        ]
        geometry = {"type": "Polygon", "coordinates": rings}
        if country["edit_country"] == "Dateline":
            geometry = {
                "type": "MultiPolygon",
                "coordinates": [[ring] for ring in rings],
            }
        properties = {
            source: country[name] for name, source in ADMIN_ATTRIBUTES.items()
        }
        return {
            "type": "Feature",
            "properties": properties | {"RANK": 1},
            "geometry": geometry,
        }

    geojson_path = tmp_path / "layer.geojson"
    features = [to_geojson_feature(country) for country in awkward.COUNTRIES]
    geojson_path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    run("import_countries", tmp_path, "--geojson", geojson_path)
    assert_same_rows(read_table(spark, tmp_path, "countries"), awkward.COUNTRIES)
