"""Tests for the snapshot lifecycle: creation, publishing, extraction, validation and expiry."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse import jobs
from editpulse.jobs import refresh
from editpulse.jobs.snapshots import open_store
from editpulse.sources.schemas import DAILY_STATS
from editpulse.sources.tables import read_snapshot
from editpulse.storage.location import Location
from editpulse.storage.releases import REPLACED_FOLDER
from tests import awkward, brute_force
from tests.compare import assert_same_rows, run_sql_definition, query, collect_records
from tests.tables import (
    append_file,
    make_changeset,
    make_member,
    stat,
    tile_to_quadkey,
    lon_lat_to_tile,
    version,
    write_tables,
)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under a folder."""
    return {file: file.stat().st_mtime_ns for file in folder.rglob("part-*.parquet")}


def fail(*arguments):
    raise RuntimeError("stopped on purpose")


def test_first_load_writes_full_rollup_and_never_overwrites(
    spark, awkward_dir, tmp_path
):
    jobs.snapshot_first_load(
        spark, awkward_dir, output=str(tmp_path), table="first_load"
    )
    mtimes = get_parquet_mtimes(tmp_path / "daily_stats.parquet/ds=2023-12-11")
    first_columns = [pq.read_metadata(file).row_group(0).column(0) for file in mtimes]
    assert {column.compression for column in first_columns} == {"ZSTD"}
    assert spark.table("first_load").schema.simpleString() == DAILY_STATS.simpleString()

    stored_rows = collect_records(spark.table("first_load").drop("ds"))
    for row in stored_rows:
        _, [(row["centroid_lon"], row["centroid_lat"])] = brute_force.read_wkb(
            row.pop("centroid")
        )
    assert_same_rows(
        stored_rows, collect_records(jobs.daily_rollup(spark, awkward_dir))
    )

    for existing_target in ({"output": str(tmp_path)}, {"table": "first_load"}):
        with pytest.raises(FileExistsError):
            jobs.snapshot_first_load(spark, awkward_dir, **existing_target)
    assert get_parquet_mtimes(tmp_path) == mtimes


def test_missing_input_column_raises(spark, tmp_path):
    roster_path = Path(write_tables(tmp_path), "members.parquet")
    pq.write_table(pq.read_table(roster_path).drop_columns("gender"), roster_path)
    with pytest.raises(ValueError, match="members lacks the columns gender"):
        jobs.snapshot_first_load(spark, str(tmp_path))


def test_republish_rewrites_only_latest_partition(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    jobs.snapshot_publish(spark, data_dir, output=str(tmp_path), table="published")
    mtimes = get_parquet_mtimes(tmp_path)
    report_df = jobs.snapshot_publish(
        spark, data_dir, output=str(tmp_path), table="published"
    )

    expected = run_sql_definition(data_dir, "snapshot_publish")
    partitions = sorted(f"ds={row['ds']}" for row in expected)
    assert_same_rows(report_df, expected)
    assert {
        file.parent.name for file in mtimes.keys() ^ get_parquet_mtimes(tmp_path)
    } == {partitions[-1]}
    for file in get_parquet_mtimes(tmp_path):
        days = pq.ParquetFile(file).read(["edit_day"])["edit_day"].to_pylist()
        assert days == sorted(days, reverse=True)
    assert [
        row.partition for row in spark.sql("SHOW PARTITIONS published").collect()
    ] == partitions


def test_publishes_initial_and_later_snapshots_to_data_dir(spark, tmp_path):
    append_file(tmp_path, "members", [make_member()])
    for day in (1, 2):
        append_file(
            tmp_path,
            "changesets",
            [make_changeset(day, created_at=datetime(2024, 5, day))],
        )
        append_file(tmp_path, "planet_history", [version(day, changeset=day)])
        report_df = jobs.snapshot_publish(spark, str(tmp_path), output=str(tmp_path))
    assert {row.ds: row.row_count for row in report_df.collect()} == {
        "2024-05-01": 1,
        "2024-05-02": 2,
    }


def test_incremental_snapshot_matches_full_load(spark, awkward_dir, tmp_path):
    source_tables = awkward.tables()
    data_path = tmp_path / "data"

    def publish(members: list[dict]) -> None:
        data_dir = write_tables(
            data_path, changesets=source_tables["changesets"], members=members
        )
        jobs.snapshot_publish(
            spark, data_dir, str(tmp_path), "in_steps", incremental=True
        )

    processed_file = append_file(
        data_path, "planet_history", source_tables["planet_history"][:300]
    )
    publish(members=[make_member()])
    # Truncate the processed file so that rereading it would return no rows.
    pq.write_table(pq.read_table(processed_file)[:0], processed_file)
    append_file(data_path, "planet_history", source_tables["planet_history"][300:])
    publish(source_tables["members"])

    jobs.snapshot_first_load(spark, awkward_dir, table="at_once")
    assert_same_rows(
        spark.table("in_steps").drop("ds"),
        collect_records(spark.table("at_once").drop("ds")),
    )


def test_publish_does_not_overwrite_single_file_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, changesets=[make_changeset(1)], daily_stats=[stat()]
    )
    original_bytes = (tmp_path / "daily_stats.parquet").read_bytes()
    with pytest.raises(NotADirectoryError):
        jobs.snapshot_publish(spark, data_dir, output=data_dir)
    assert (tmp_path / "daily_stats.parquet").read_bytes() == original_bytes


def test_empty_snapshot_overwrites_existing_partition(spark, tmp_path):
    non_member_changeset = make_changeset(1, uid=99, created_at=datetime(2024, 10, 20))
    snapshots = [stat(ds="2024-06-09"), stat(ds="2024-10-20")]
    data_dir = write_tables(
        tmp_path, changesets=[non_member_changeset], daily_stats=snapshots
    )
    assert [row.ds for row in jobs.snapshot_publish(spark, data_dir).collect()] == [
        "2024-06-09"
    ]


def test_failed_write_preserves_published_snapshot(spark, awkward_dir, tmp_path):
    store = open_store(Location(spark, tmp_path))
    ds = "2024-10-20"
    snapshot_df = read_snapshot(spark, awkward_dir, ds)
    store.publish(snapshot_df, ds)
    mtimes = get_parquet_mtimes(tmp_path)

    fail_last_task = F.when(
        F.spark_partition_id() == 3, F.raise_error("stopped on purpose")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        store.publish(
            snapshot_df.repartition(4).withColumn("uid", fail_last_task.cast("bigint")),
            ds,
        )
    assert get_parquet_mtimes(tmp_path / f"daily_stats.parquet/ds={ds}") == mtimes
    assert store.is_published(ds)


def test_published_store_is_readable_as_data_dir(spark, awkward_dir, tmp_path):
    jobs.snapshot_publish(spark, awkward_dir, output=str(tmp_path))
    inventory = collect_records(jobs.snapshot_inventory(spark, str(tmp_path)))
    assert Counter(
        (row["ds"], row["file_name"], row["row_count"]) for row in inventory
    ) == Counter(
        (
            file.parent.name.removeprefix("ds="),
            file.name,
            pq.read_metadata(file).num_rows,
        )
        for file in get_parquet_mtimes(tmp_path)
    )

    # Corrupt an older snapshot so that any job that reads it fails.
    for file in get_parquet_mtimes(tmp_path / "daily_stats.parquet/ds=2023-12-11"):
        file.write_bytes(b"not Parquet")
    smoke_check_df = jobs.snapshot_smoke_check(spark, str(tmp_path))
    assert_same_rows(
        smoke_check_df, run_sql_definition(awkward_dir, "snapshot_smoke_check")
    )
    latest_counts = jobs.overall_counts(spark, str(tmp_path), ds="latest").first()
    assert latest_counts.rows_read == len(
        run_sql_definition(awkward_dir, "rollup_figures")
    )


def test_expiry_retains_latest_snapshot_and_only_modifies_working_copy(
    spark, data_dir, tmp_path
):
    unrelated_partition = tmp_path / "ds=2020-01-01"
    unrelated_partition.mkdir()
    source_rows = query(data_dir, "FROM daily_stats")
    report = collect_records(
        jobs.snapshot_expiry(spark, data_dir, output=str(tmp_path))
    )

    assert all(row.pop("files_before") >= 1 for row in report)
    expected_sql = """
        SELECT ds, count(*) AS rows_before, ds = max(ds) OVER () AS kept,
            if(kept, rows_before, 0) AS rows_after,
            if(kept, sum(new_features + edited_features), 0) AS all_feats_after
        FROM daily_stats GROUP BY ds
    """
    assert_same_rows(report, query(data_dir, expected_sql))
    assert {file.parent.name for file in get_parquet_mtimes(tmp_path)} == {
        "ds=2024-10-20"
    }
    assert unrelated_partition.exists()
    assert query(data_dir, "FROM daily_stats") == source_rows


def test_expiry_is_idempotent(spark, tmp_path):
    data_path = tmp_path / "data"
    output = tmp_path / "output"

    def run_expiry() -> dict[str, bool]:
        report_df = jobs.snapshot_expiry(spark, str(data_path), output=str(output))
        return {row.ds: row.kept for row in report_df.collect()}

    append_file(
        data_path, "daily_stats", [stat(ds="2024-06-09"), stat(ds="2024-10-20")]
    )
    assert run_expiry() == {"2024-06-09": False, "2024-10-20": True}
    mtimes = get_parquet_mtimes(output)
    assert run_expiry() == {"2024-10-20": True}
    assert get_parquet_mtimes(output) == mtimes

    append_file(data_path, "daily_stats", [stat(ds="2024-11-01")])
    assert run_expiry()["2024-11-01"]
    assert [folder.name for folder in output.glob("working-copy/ds=*")] == [
        "ds=2024-11-01"
    ]


@pytest.mark.parametrize("job", [jobs.snapshot_extract, jobs.dashboard_export])
def test_run_before_snapshot_exists_leaves_no_stale_extract(spark, tmp_path, job):
    data_path = tmp_path / "data"
    output = str(tmp_path / "output")
    append_file(data_path, "daily_stats", [stat(ds="2024-06-09")])
    rows_before = collect_records(job(spark, str(data_path), output=output))
    append_file(data_path, "daily_stats", [stat(lon=0.0, lat=0.0)])
    rows_after = collect_records(job(spark, str(data_path), output=output))
    assert rows_after != rows_before and all(
        row.get("all_feats", 1) == 1 for row in rows_after
    )
    extract_df = spark.read.parquet(f"{output}/extract_2024-10-20.parquet")
    assert [row.h3 for row in extract_df.collect()] == ["88754e6499fffff"]


def test_extract_adds_points_and_cells_to_every_row(spark, data_dir):
    extract_df = jobs.snapshot_extract(spark, data_dir)
    expected = [
        row
        for row in run_sql_definition(data_dir, "positioned_stats")
        if row["ds"] == "2024-10-20"
    ]
    for row in expected:
        row["cell"] = row["centroid"] and tile_to_quadkey(
            *lon_lat_to_tile(row["lon"], row["lat"], 16), 16
        )
    assert_same_rows(
        extract_df,
        [{name: row[name] for name in extract_df.columns} for row in expected],
    )


def test_extract_is_reused_only_when_complete(spark, awkward_dir, tmp_path):
    expected = collect_records(
        jobs.snapshot_extract(spark, awkward_dir, output=str(tmp_path))
    )
    mtimes = get_parquet_mtimes(tmp_path)
    assert set(pq.read_schema(next(iter(mtimes))).names) > set(DAILY_STATS.names)

    jobs.snapshot_extract(spark, awkward_dir, output=str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes

    (tmp_path / "extract_2024-10-20.parquet/_SUCCESS").unlink()
    next(iter(mtimes)).unlink()
    assert_same_rows(
        jobs.snapshot_extract(spark, awkward_dir, output=str(tmp_path)), expected
    )


def test_every_row_gets_h3_cell_of_its_centroid(spark, tmp_path):
    rows = [
        stat(1, lon=0.0, lat=0.0),
        stat(1, lon=0.0, lat=0.0),
        stat(2, centroid=None),
    ]
    rows += [stat(3, lon=13.377704, lat=52.516262), stat(4, ds="2024-06-09")]
    indexed_df = jobs.hex_cell_index(spark, write_tables(tmp_path, daily_stats=rows))
    assert Counter(
        (row.uid, row.h3, row.h3_number) for row in indexed_df.collect()
    ) == {
        (1, "88754e6499fffff", 0x88754E6499FFFFF): 2,
        (2, None, None): 1,
        (3, "881f1d4887fffff", 0x881F1D4887FFFFF): 1,
    }


def test_failed_refresh_resumes_from_snapshot(
    spark, awkward_dir, tmp_path, monkeypatch
):
    site = tmp_path / "site"
    (site / "z15_daily.geojsonseq").mkdir(parents=True)
    old_files = [
        site / "daily_activity.csv",
        site / "z15_daily.geojsonseq/part-old.json",
    ]
    for file in [*old_files, site / "index.html"]:
        file.write_text("older")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(refresh, "export_numbers_page", fail)
        jobs.full_refresh(spark, awkward_dir, output=str(tmp_path))
    assert [file.read_text() for file in old_files] == ["older", "older"]

    monkeypatch.setattr(refresh, "build_rollup", fail)
    report = collect_records(
        jobs.full_refresh(spark, awkward_dir, output=str(tmp_path))
    )
    assert_same_rows(report, run_sql_definition(awkward_dir, "full_refresh"))
    published_files = {row["file"] for row in report}
    assert {file.name for file in site.glob("[!.]*")} == {
        "index.html",
        *published_files,
    }
    assert {x.name for x in tmp_path.iterdir()} == {
        "daily_stats.parquet",
        "site",
        REPLACED_FOLDER,
    }


def test_second_refresh_swaps_layers_and_recovers_from_failed_rename(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_refresh() -> DataFrame:
        return jobs.full_refresh(
            spark, awkward_dir, output=str(tmp_path), archives=True
        )

    def move_or_fail(
        source: Location, target: Location, original_move=Location.move_to
    ) -> None:
        (fail if target.name == layer.name else original_move)(source, target)

    layer = tmp_path / "site/z15_daily.geojsonseq"
    run_refresh()
    first_parts = {file.name for file in layer.iterdir()}
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        run_refresh()
    [staging_dir] = tmp_path.glob("site/.incoming-*")
    second_parts = {file.name for file in staging_dir.iterdir()}

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(refresh, "open_store", fail)
        run_refresh()
    assert {file.name for file in layer.iterdir()} == second_parts != first_parts
    assert {
        file.name for file in tmp_path.glob(f"{REPLACED_FOLDER}/*-{layer.name}/*")
    } == first_parts

    assert_same_rows(run_refresh(), run_sql_definition(awkward_dir, "full_refresh"))
    manifest = json.loads((tmp_path / "site/archives/archives.json").read_text())
    archives = {file.name for file in tmp_path.glob("site/archives/*.pmtiles")}
    assert archives == {entry["file"] for entry in manifest} != set()


def test_merge_includes_late_changesets_and_skips_commit_without_new_data(
    spark, tmp_path
):
    data_path = tmp_path / "data"
    output = tmp_path / "output"
    for ids in ([1, 20], [10]):
        changesets = [
            make_changeset(id, created_at=datetime(2024, 3, id)) for id in ids
        ]
        append_file(data_path, "changesets", changesets)
        append_file(
            data_path, "planet_history", [version(id, changeset=id) for id in ids]
        )
        data_dir = write_tables(data_path, members=[make_member()])
        merged_df = jobs.rollup_incremental_merge(spark, data_dir, output=str(output))
    assert sorted(row.edit_day.day for row in merged_df.collect()) == [1, 10, 20]

    mtimes = get_parquet_mtimes(output)
    assert (
        jobs.rollup_incremental_merge(spark, data_dir, output=str(output)).count() == 3
    )
    assert get_parquet_mtimes(output) == mtimes


def test_incremental_merge_is_idempotent(spark, awkward_dir, tmp_path):
    jobs.rollup_incremental_merge(spark, awkward_dir, output=str(tmp_path))
    replay_options = {"cutoff": datetime(2021, 1, 1), "output": str(tmp_path)}
    merged_df = jobs.rollup_incremental_merge(spark, awkward_dir, **replay_options)
    assert_same_rows(
        merged_df, run_sql_definition(awkward_dir, "rollup_incremental_merge")
    )


def test_roster_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    source_tables = awkward.tables()
    updates = sorted(source_tables["member_updates"], key=lambda update: update["seq"])
    for batch_id, batch in enumerate(
        [updates[20:], updates[:10], updates[20:], updates[10:20]]
    ):
        batch_dir = write_tables(
            tmp_path / str(batch_id),
            members=source_tables["members"],
            member_updates=batch,
        )
        roster_df = jobs.roster_upsert(
            spark, batch_dir, output=str(tmp_path / "output")
        )
    assert_same_rows(roster_df, run_sql_definition(awkward_dir, "roster_upsert"))
