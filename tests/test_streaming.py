"""Check that streaming results are independent of arrival order, batching and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from editpulse import streaming
from editpulse.jobs.snapshots import open_store
from editpulse.sources import tables as sources
from editpulse.storage import tables as storage
from editpulse.storage.location import Location
from editpulse.streaming.runner import STATE_SETTINGS
from tests import awkward
from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import append_file, make_changeset, make_member, stat, write_tables

STREAM_SOURCE_TABLES = {
    "stream_changeset_totals": ["planet_history", "changesets"],
    "stream_changeset_upsert": ["changeset_feed"],
    "stream_contributor_milestones": ["daily_stats"],
    "stream_country_activity": ["changesets"],
    "stream_daily_activity": ["changeset_feed"],
    "stream_hashtag_windows": ["changesets"],
    "stream_mapping_sessions": ["changesets"],
    "stream_snapshot_series": ["daily_stats"],
    "stream_tile_day_rollup": ["changesets"],
}


def remove_last_commit(output: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    last_commit = max(
        (output / "checkpoint/commits").glob("[0-9]*"), key=lambda log: int(log.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", streaming.__all__)
def test_out_of_order_batches_match_reference_after_restart(
    spark, tmp_path, configure, monkeypatch, name
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    monkeypatch.setattr(storage, "MAX_FOLDERS", 3)
    job = getattr(streaming, name)
    data_path = tmp_path / "data"
    output = tmp_path / "output"
    source_tables = awkward.tables()

    def write_batches(*batch_ids: int) -> str:
        for table in STREAM_SOURCE_TABLES[name]:
            shuffled_rows = random.Random(2).sample(
                source_tables[table], len(source_tables[table])
            )
            for batch_id in batch_ids:
                append_file(data_path, table, shuffled_rows[batch_id::4])
        return write_tables(data_path, **source_tables)

    assert_same_rows(
        job(spark, write_batches(0, 1), output=str(output)),
        run_sql_definition(data_path, name),
    )
    remove_last_commit(output)
    append_file(data_path, STREAM_SOURCE_TABLES[name][0], [])
    assert_same_rows(
        job(spark, write_batches(2, 3), output=str(output)),
        run_sql_definition(data_path, name),
    )


def test_running_stream_ingests_new_files_while_output_is_read(spark, tmp_path):
    data_path = tmp_path / "data"
    output = tmp_path / "output"
    initial_file = append_file(data_path, "changesets", [make_changeset(1)])
    staged_file = append_file(tmp_path / "elsewhere", "changesets", [make_changeset(2)])
    data_dir = write_tables(data_path, members=[make_member()])

    def process_and_count_changesets() -> int:
        query.processAllAvailable()
        return (
            storage.read_stored_table(Location(spark, output / "rollup"))
            .first()
            .total_changesets
        )

    with ThreadPoolExecutor() as pool:
        options = {"output": str(output), "every": "1 second"}
        future = pool.submit(
            streaming.stream_tile_day_rollup, spark, data_dir, **options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            assert process_and_count_changesets() == 1
            staged_file.rename(initial_file.with_name("later.parquet"))
            time.sleep(1.5)
            assert process_and_count_changesets() == 2
        finally:
            query.stop()
    assert future.result().count() == 1


def test_state_is_stored_on_disk_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    streaming.stream_hashtag_windows(spark, awkward_dir, output=str(tmp_path))
    assert list((tmp_path / "checkpoint/state").rglob("*.changelog"))
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    data_path = tmp_path / "data"
    output = str(tmp_path / "output")
    for index in range(2):
        file = append_file(
            data_path, "changesets", [make_changeset(index, tags={"hashtags": "#aid"})]
        )
        if index:
            os.utime(file, (1e9, 1e9))
        windows_df = streaming.stream_hashtag_windows(
            spark, str(data_path), output=output
        )
    assert [row.changesets for row in windows_df.collect()] == [2] * 7


def test_late_changeset_merges_two_sessions(spark, tmp_path):
    data_path = tmp_path / "data"
    output = str(tmp_path / "output")
    noon = make_changeset(0)["created_at"].replace(hour=12)

    def ingest_and_get_sessions(*hours: int) -> list[tuple]:
        append_file(
            data_path,
            "changesets",
            [make_changeset(h, created_at=noon.replace(hour=h)) for h in hours],
        )
        data_dir = write_tables(data_path, members=[make_member()])
        sessions_df = streaming.stream_mapping_sessions(spark, data_dir, output=output)
        return sorted(
            (row.session_start.hour, row.seconds) for row in sessions_df.collect()
        )

    assert ingest_and_get_sessions(11, 13, 20) == [(11, 0), (13, 0), (20, 0)]
    assert ingest_and_get_sessions(12) == [(11, 7200), (20, 0)]
    assert ingest_and_get_sessions(10) == [(10, 10_800), (20, 0)]


def test_series_contains_only_latest_snapshot(spark, tmp_path):
    data_path = tmp_path / "data"
    output = str(tmp_path / "output")

    def ingest_and_get_series(ds: str, month: int, **overrides) -> list[tuple]:
        day = stat()["edit_day"].replace(month=month)
        append_file(data_path, "daily_stats", [stat(day=day, ds=ds, **overrides)])
        series_df = streaming.stream_snapshot_series(
            spark, str(data_path), output=output
        )
        return sorted((row.ds, row.month.month) for row in series_df.collect())

    assert ingest_and_get_series("2024-06-09", 1) == [("2024-06-09", 1)]
    assert ingest_and_get_series("2024-10-20", 2) == [("2024-10-20", 2)]
    assert ingest_and_get_series("2024-06-09", 3) == [("2024-10-20", 2)]
    assert ingest_and_get_series("2024-10-20", 4) == [
        ("2024-10-20", 2),
        ("2024-10-20", 4),
    ]
    assert ingest_and_get_series("2024-11-01", 5, centroid=None) == []


@pytest.mark.parametrize("archived", [1, 3])
def test_series_retains_data_from_archived_source_files(spark, tmp_path, archived):
    data_path = tmp_path / "data"
    output = str(tmp_path / "output")

    def write_month_file(month: int) -> Path:
        file = append_file(
            data_path,
            "daily_stats",
            [stat(day=stat()["edit_day"].replace(month=month))],
        )
        return file.rename(file.with_stem(f"month-{month}"))

    files = [write_month_file(month) for month in (1, 2, 3)]
    streaming.stream_snapshot_series(spark, str(data_path), output=output)
    for file in files[:archived]:
        file.rename(tmp_path / file.name)
    write_month_file(4)
    series_df = streaming.stream_snapshot_series(spark, str(data_path), output=output)
    assert {row.month.month: row.all_feats for row in series_df.collect()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }


def test_republished_snapshot_is_not_double_counted(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    location = Location(spark, tmp_path / "with a space")
    ds = "2024-10-20"
    for _ in range(2):
        open_store(location).publish(
            sources.read_snapshot(spark, awkward_dir, ds).repartition(2), ds
        )
        series_df = streaming.stream_snapshot_series(
            spark, str(location), output=str(tmp_path)
        )
        assert_same_rows(
            series_df, run_sql_definition(awkward_dir, "stream_snapshot_series")
        )


def test_invalid_records_are_quarantined_with_reason(spark, tmp_path):
    invalid_cases = {
        "no_id": {"id": None},
        "no_created_at": {"created_at": None},
        "no_num_changes": {"num_changes": None},
        "negative_num_changes": {"num_changes": -1},
        "incomplete_box": {"min_lon": None},
        "swapped_bounds": {"min_lat": 6.0},
        "out_of_range": {"max_lon": 180.5},
    }
    feed = [
        make_changeset(1) | overrides | {"seq": seq}
        for seq, overrides in enumerate(invalid_cases.values())
    ]
    data_dir = write_tables(
        tmp_path / "data", changesets=[make_changeset(1)], changeset_feed=feed
    )

    result_df = streaming.stream_changeset_upsert(spark, data_dir, output=str(tmp_path))
    quarantine_df = storage.read_stored_table(Location(spark, tmp_path / "quarantine"))
    assert [(row.id, row.seq) for row in result_df.collect()] == [(1, None)]
    assert {row.seq: row.reason for row in quarantine_df.collect()} == dict(
        enumerate(invalid_cases)
    )
