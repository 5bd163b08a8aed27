"""Input readers shared across jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from editpulse.plans.changesets import (
    join_element_counts,
    enriched_changesets,
    get_local_member_changesets,
)
from editpulse.plans.edits import prepare_edits
from editpulse.plans.rollup import daily_rollup
from editpulse.sources.tables import (
    RAW_TABLES,
    read_raw_tables,
    read_snapshot,
    read_table,
    require_columns,
    resolve_ds,
)
from editpulse.storage.location import Location
from editpulse.streaming.history import update_element_counts


def read_edits(spark: SparkSession, data_dir: str, ds: str) -> DataFrame:
    """Read the edits in a snapshot, keeping only rows with a centroid."""
    return prepare_edits(read_snapshot(spark, data_dir, ds))


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries")


def read_validated_raw_tables(
    spark: SparkSession, data_dir: str, inputs: Sequence[str]
) -> list[DataFrame]:
    """Read raw tables from ``data_dir`` or catalog tables ``inputs``, checking required columns."""
    if not inputs:
        require_columns(spark, data_dir, *RAW_TABLES)
    return read_raw_tables(spark, data_dir, inputs)


def build_rollup(
    spark: SparkSession,
    data_dir: str,
    memory: Location | None = None,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Build the current rollup from raw tables in ``data_dir`` or the catalog tables ``inputs``.

    If a state folder is passed as ``memory``, only history files not yet processed are read.
    """
    if memory and inputs:
        raise ValueError("Only the history of a data folder can be read incrementally")
    changesets, history, members = read_raw_tables(spark, data_dir, inputs)
    if memory:
        counts = update_element_counts(spark, data_dir, memory / "counted_history")
        return daily_rollup(
            join_element_counts(
                get_local_member_changesets(changesets, members), counts
            ),
            members,
        )
    return daily_rollup(enriched_changesets(changesets, history, members), members)


def resolve_report_date(
    spark: SparkSession, data_dir: str, ds: str, today: date | None
) -> date:
    """Return the report date: ``today`` if given, otherwise the snapshot date."""
    return today or date.fromisoformat(resolve_ds(spark, data_dir, ds))
