"""Tests for snapshots and views built from catalog tables."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from editpulse import jobs
from editpulse.plans.edits import with_position
from editpulse.sources.tables import RAW_TABLES, read_table
from editpulse.warehouse import Warehouse
from tests.compare import (
    assert_same_rows,
    run_sql_definition,
    physical_plan,
    collect_records,
)
from tests.tables import make_changeset, version, write_tables


@pytest.fixture
def names(spark, data_dir, tmp_path) -> tuple[str, ...]:
    """Load the raw tables into a dedicated database and return their qualified names."""
    database = f"raw_{tmp_path.name}"
    spark.sql(f"CREATE DATABASE {database}")
    for table in RAW_TABLES:
        read_table(spark, data_dir, table).write.saveAsTable(f"{database}.{table}")
    return tuple(f"{database}.{table}" for table in RAW_TABLES)


def test_views_and_loads_match_batch_jobs_and_reflect_appends(
    spark, data_dir, names, tmp_path
):
    def read_with_position(table: str) -> DataFrame:
        return with_position(spark.table(table)).drop("centroid")

    warehouse = Warehouse(spark, *names, enriched_view="uploads", rollup_view="days")
    assert_same_rows(
        spark.table("uploads"), run_sql_definition(data_dir, "enriched_changesets")
    )
    assert physical_plan(spark.table("days")).count(".planet_history[") == 1

    ds = warehouse.load()
    batch_table = f"{names[0]}_in_one_batch"
    jobs.snapshot_first_load(spark, "nowhere", ds, table=batch_table, inputs=names)
    expected = collect_records(read_with_position(batch_table))
    assert warehouse.load() == ds
    assert_same_rows(read_with_position(warehouse.store.table), expected)

    for day in (1, 2):
        changeset = make_changeset(
            -day, expected[0]["uid"], created_at=datetime(2025, 1, day)
        )
        new_data_dir = write_tables(
            tmp_path, changesets=[changeset], planet_history=[version(1, -day)]
        )
        for name, table in zip(names, RAW_TABLES):
            read_table(spark, new_data_dir, table).write.insertInto(name)
        assert (
            spark.sql("SELECT max(edit_day) FROM days").first()[0]
            == changeset["created_at"].date()
        )
    assert warehouse.load() == "2025-01-02"
    assert_same_rows(
        read_with_position(warehouse.store.table).filter(f"ds = '{ds}'"), expected
    )


@pytest.mark.parametrize("data_dir", ["sample"], indirect=True)
def test_publish_and_refresh_accept_table_names(spark, data_dir, names, tmp_path):
    countries = collect_records(read_table(spark, data_dir, "countries"))
    countries_only_dir = write_tables(tmp_path, countries=countries)
    [report_row] = collect_records(
        jobs.snapshot_publish(spark, countries_only_dir, inputs=names)
    )
    assert report_row in run_sql_definition(data_dir, "snapshot_publish")
    refresh_report_df = jobs.full_refresh(spark, countries_only_dir, inputs=names)
    assert_same_rows(refresh_report_df, run_sql_definition(data_dir, "full_refresh"))

    with pytest.raises(ValueError, match="planet_history lacks the columns chapter_id"):
        Warehouse(spark, *names[:2], names[1])
