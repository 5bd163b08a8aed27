"""Helpers for writing streaming queries to stored tables.

Roster and country lookups run per micro-batch rather than on the stream. A batch can be counted,
so skewed keys can be detected and split, and each batch sees the current roster.
"""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from editpulse.storage.location import Location
from editpulse.storage.scratch import checkpoint
from editpulse.storage.summaries import SummaryTable
from editpulse.storage.tables import AppendTable, KeyedTable

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply unset state store settings. A query retains those it started with."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_foreach_batch(
    stream: DataFrame,
    folder: Location,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call ``on_batch`` with each micro-batch and its ID. A restart may replay the last batch.

    Returns once all files available at startup are processed. If ``every`` is a trigger interval
    such as ``"5 minutes"``, the query keeps polling for new files instead.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(batch_df, batch_id)
        logger.info("Stored batch %d in %s", batch_id, folder)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_settings(stream.sparkSession):
        query = writer.start(checkpointLocation=str(folder / "checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate(
    aggregate: DataFrame,
    location: Location,
    keys: Sequence[str],
    every: str | None,
    select: Transform = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregate's updates into a table, optionally filtered by ``select``."""
    table = KeyedTable(location, aggregate.schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state while evaluating a batch, so the batch must be fully materialised
        # exactly once, even if it is already committed to the table.
        table.upsert(select(checkpoint(batch_df)), batch_id)

    run_foreach_batch(aggregate, location.parent, write_batch, every)
    return table.read()


def maintain_summary(
    stream: DataFrame,
    location: Location,
    keys: Sequence[str],
    every: str | None,
    condense: Transform,
    summarise: Transform,
) -> DataFrame:
    """Append each pre-aggregated batch, recompute affected groups and return the full summary."""
    empty_df = stream.sparkSession.read.schema(stream.schema).parquet()
    details = AppendTable(
        location.parent / "details", condense(empty_df).schema, sort_by=keys[0]
    )
    summary = SummaryTable(location, details, keys, summarise)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        details.append(condense(batch_df), batch_id)
        summary.refresh()

    run_foreach_batch(stream, location.parent, write_batch, every)
    return summary.read()
