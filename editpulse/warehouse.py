"""Load snapshots from catalog tables through views that analysts can also query."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.jobs.snapshots import get_next_ds, open_store
from editpulse.plans import snapshots, views
from editpulse.sources.tables import quoted, read_raw_tables
from editpulse.storage.scratch import resolve_output_folder


class Warehouse:
    """Two temporary views over raw catalog tables, and a snapshot ``table`` loaded from them.

    Table names may be database-qualified. The views are created once, are session-scoped and always
    reflect the current contents of their source tables. Snapshots are stored under ``output``.
    """

    def __init__(
        self,
        spark: SparkSession,
        changesets: str = "changesets",
        history: str = "planet_history",
        members: str = "members",
        *,
        output: str | None = None,
        table: str | None = None,
        enriched_view: str = "enriched_changesets",
        rollup_view: str = "daily_rollup",
    ):
        self.spark, self.rollup_view = spark, rollup_view
        self._inputs = changesets, history, members
        read_raw_tables(spark, None, self._inputs)
        self.store = open_store(resolve_output_folder(spark, output), table)

        views.register_functions(spark)
        view_queries = {
            enriched_view: views.enriched_changesets(*map(quoted, self._inputs)),
            rollup_view: views.daily_rollup(quoted(enriched_view), quoted(members)),
        }
        for name, query in view_queries.items():
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS {query}")

    def load(self) -> str | None:
        """Publish the rollup view as a snapshot dated by the latest changeset; return its ``ds``.

        Overwrites any snapshot with the same ``ds``. Writes nothing if there are no changesets.
        """
        changesets, *_ = read_raw_tables(self.spark, None, self._inputs)
        if ds := get_next_ds(changesets):
            self.store.publish(self.spark.table(self.rollup_view), ds)
        self.store.register()
        return ds

    def report(self) -> DataFrame:
        """Return totals per snapshot and year, read from the catalog table."""
        return snapshots.totals_by_year(self.spark.table(self.store.table)).drop(
            "sum_edits"
        )
