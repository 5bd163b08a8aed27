"""Aggregate tables refreshed incrementally from a detail table by recomputing changed groups.

This suits non-additive metrics: distinct counts, means of distinct points, and any aggregate
from which an updated row has to be retracted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.joins import lookup_join
from editpulse.storage.location import Location
from editpulse.storage.scratch import checkpoint
from editpulse.storage.tables import AppendTable, KeyedTable


class SummaryTable:
    """A materialized view of ``summarise(details)``, always consistent with one detail version.

    ``summarise`` must group by ``keys`` and return no null keys. The first key is a date, by which
    the detail table should be sorted: changes cluster in time, so the scan can then skip most rows.
    """

    def __init__(
        self,
        location: Location,
        details: AppendTable,
        keys: Sequence[str],
        summarise: Callable[[DataFrame], DataFrame],
    ):
        self._details = details
        self._table = KeyedTable(location, summarise(details.read()).schema, keys)
        self._summarise = summarise

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self) -> None:
        """Apply all pending changes from the detail table in a single commit."""
        applied_version = self._table.version
        latest_version = self._details.version
        keys = self._table.keys
        if applied_version == latest_version:
            return
        if not self._details.knows_changes(after=applied_version):
            self._table.replace(self._summarise(self._details.read()), latest_version)
            return

        changed_keys_df = checkpoint(
            self._details.changes(after=applied_version).select(*keys).distinct()
        )
        changed_days = changed_keys_df.agg(F.collect_set(keys[0])).first()[0]
        candidates_df = self._details.read_where(F.col(keys[0]).isin(changed_days))
        affected_df = lookup_join(
            candidates_df,
            changed_keys_df,
            keys,
            "left_semi",
            spread_by=candidates_df.columns,
        )
        summary_df = self._summarise(affected_df).withColumn("_remains", F.lit(True))
        self._table.upsert(
            changed_keys_df.join(summary_df, keys, "left"),
            latest_version,
            delete_when=F.col("_remains").isNull(),
        )
