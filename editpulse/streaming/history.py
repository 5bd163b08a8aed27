"""Incremental element counts: each history file is processed once and reused across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.numbers import sum_columns
from editpulse.plans.changesets import element_counts
from editpulse.sources.schemas import COUNTERS, ELEMENT_COUNTS
from editpulse.sources.tables import stream_table
from editpulse.storage.location import Location
from editpulse.storage.tables import AppendTable
from editpulse.streaming.runner import run_foreach_batch


def update_element_counts(
    spark: SparkSession, data_dir: str, folder: Location
) -> DataFrame:
    """Update the counts in ``folder`` from new history files and return the totals per changeset.

    The counts cover all accounts, so edits made before a member joined are included. The history
    must be append-only: rewritten files are not reprocessed.
    """
    table = AppendTable(folder / "counts", ELEMENT_COUNTS)
    history = stream_table(spark, data_dir, "planet_history").select(
        "changeset", "element_type", "element_version", "visible", "tags"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(element_counts(batch_df), batch_id)

    run_foreach_batch(history, folder, write_batch, every=None)
    return table.read().groupBy("changeset").agg(*sum_columns(*COUNTERS))
