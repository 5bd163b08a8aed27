"""Tests for table storage and scratch space."""

import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.sinks.files import write_feature_sequence
from editpulse.storage import tables
from editpulse.storage.location import Location, StagingFolder
from editpulse.storage.releases import REPLACED_FOLDER
from editpulse.storage.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    materialize,
    get_shared_folder,
)
from editpulse.storage.summaries import SummaryTable
from editpulse.storage.tables import AppendTable, KeyedTable
from tests.compare import count_scanned_rows
from tests.tables import create_dataframe


def test_layer_is_replaced_only_by_successful_write(spark, tmp_path):
    target = Location(spark, tmp_path) / "layer"
    layer = write_feature_sequence(spark.range(1), target)
    with pytest.raises(Exception, match="stopped"):
        write_feature_sequence(
            spark.range(1).selectExpr("int(raise_error('stopped')) id"), target
        )
    assert [row.id for row in layer.read().collect()] == [0]

    write_feature_sequence(spark.range(5, 6), target)
    assert [row.id for row in layer.read().collect()] == [5]
    assert {entry.name for entry in tmp_path.iterdir()} == {"layer", REPLACED_FOLDER}


def test_duplicate_and_incomplete_commits_are_ignored(spark, tmp_path):
    table = AppendTable(Location(spark, tmp_path), spark.range(0).schema)
    table.append(spark.range(0, 2), version=0)
    table.append(spark.range(5, 9), version=0)
    table.append(spark.range(5, 9), version=1)
    next(tmp_path.glob("commits-00000001-*/_SUCCESS")).unlink()
    assert table.version == 0

    table.append(spark.range(2, 3), version=1)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]


def test_keyed_table_and_summary_match_in_memory_model(spark, tmp_path, monkeypatch):
    """Apply out-of-order updates, deletes and reinserts across several compactions."""
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    schema = "key int, seq int, day date, gone boolean"
    rng = random.Random(3)
    table = KeyedTable(
        Location(spark, tmp_path / "rows"),
        create_dataframe(spark, [], schema).schema,
        ["key"],
    )
    daily_summary = SummaryTable(
        Location(spark, tmp_path / "days"),
        table,
        ["day"],
        lambda df: df.groupBy("day").count(),
    )

    sequence_numbers = rng.sample(range(40), 40)
    latest_by_key = {}
    for step in range(9):
        changes = [
            (
                key,
                sequence_numbers.pop(),
                date(2024, 1, rng.randint(1, 4)),
                rng.random() < 0.3,
            )
            for key in rng.sample([None, *range(8)], 4)
        ]
        table.upsert(
            create_dataframe(spark, changes, schema),
            delete_when=F.col("gone"),
            sequence="seq",
        )
        for key, *state in changes:
            latest_by_key[key] = max(latest_by_key.get(key, state), state)
        if step % 3 != 1:
            daily_summary.refresh()
            days = [
                day for _, day, is_deleted in latest_by_key.values() if not is_deleted
            ]
            assert dict(daily_summary.read().collect()) == {
                day: days.count(day) for day in days
            }

    expected = [(key, *state) for key, state in latest_by_key.items() if not state[-1]]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        expected, key=str
    )
    assert len(list((tmp_path / "rows").iterdir())) <= 6


def test_summary_refresh_includes_compacted_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)

    def make_batch(day: int, num_keys: int) -> DataFrame:
        return spark.range(num_keys).selectExpr(
            "xxhash64(id) AS key", f"DATE '2024-01-0{day}' AS day"
        )

    table = KeyedTable(
        Location(spark, tmp_path / "rows"), make_batch(1, 0).schema, ["key"]
    )
    daily_summary = SummaryTable(
        Location(spark, tmp_path / "days"),
        table,
        ["day"],
        lambda df: df.groupBy("day").count(),
    )
    table.upsert(make_batch(1, num_keys=5000))
    table.upsert(make_batch(2, num_keys=1))
    daily_summary.refresh()
    table.upsert(make_batch(3, num_keys=1))
    table.upsert(make_batch(4, num_keys=1))
    daily_summary.refresh()
    assert {day.day: count for day, count in daily_summary.read().collect()} == {
        1: 4999,
        4: 1,
    }


def test_small_batch_scans_only_affected_key_ranges(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    base_df = spark.range(1_000_000).selectExpr(
        "id * 7919 % 1000000 AS key", "0 AS seq"
    )
    table = KeyedTable(Location(spark, tmp_path), base_df.schema, ["key"])
    table.replace(base_df)
    batch_df = spark.range(50).selectExpr("id + id % 2 * 900000 AS key", "1 AS seq")
    table.upsert(batch_df, sequence="seq")

    changes_df = table.changes(after=0)
    assert len(changes_df.collect()) == 100
    assert count_scanned_rows(changes_df) < 50_000

    table.upsert(base_df.filter("key > 10").withColumn("seq", F.lit(2)))
    unchanged_df = table.read_where(F.col("seq") == 1)
    assert sorted(row.key for row in unchanged_df.collect()) == [0, 2, 4, 6, 8, 10]
    assert count_scanned_rows(unchanged_df) < 2_000_000 / 3


def test_lists_folders_superseded_by_previous_run(spark, tmp_path):
    location = Location(spark, tmp_path)
    for _ in range(2):
        AppendTable(location, spark.range(0).schema).replace(spark.range(2))
    [superseded_folder] = tables.list_superseded_folders(location)
    assert superseded_folder.name.startswith("commits-00000000-00000000")


def test_staging_folder_does_not_delete_outside_its_root(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    folder = StagingFolder(Location(spark, tmp_path), "work")
    folder.make_folder()
    with pytest.raises(ValueError, match="not an entry"):
        folder.remove_child(folder / "../kept")
    folder.remove()
    assert [entry.name for entry in tmp_path.iterdir()] == ["kept"]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        shared_folder in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,3000]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
