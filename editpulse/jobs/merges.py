"""Incremental merge and upsert jobs that update stored tables without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse import defaults
from editpulse.operators.joins import lookup_join, prefilter
from editpulse.operators.windows import latest_per_key
from editpulse.plans import rollup
from editpulse.plans.changesets import (
    element_counts,
    join_element_counts,
    get_local_member_changesets,
)
from editpulse.sources.tables import read_raw_tables, read_table
from editpulse.storage.location import Location
from editpulse.storage.scratch import materialize, resolve_output_folder
from editpulse.storage.summaries import SummaryTable
from editpulse.storage.tables import AppendTable, KeyedTable

MEMBERSHIP_KEYS = ["uid", "chapter_id"]

_MERGED_MEASURES = rollup.VOLUME_MEASURES | {
    "new_features": F.sum,
    "edited_features": F.sum,
}


def _build_ledger_rows(local_changesets: DataFrame, history: DataFrame) -> DataFrame:
    rollup_rows = rollup.to_rollup_rows(
        join_element_counts(local_changesets, element_counts(history))
    )
    return rollup_rows.select("id", *rollup.GROUP, "lon", "lat", *_MERGED_MEASURES)


def merge_changesets(
    folder: Location, changesets: DataFrame, history: DataFrame, members: DataFrame
) -> DataFrame:
    """Merge new changesets into the rollup in ``folder`` and return the full rollup.

    New changesets are found by an anti-join on id alone against a ledger stored with the rollup.
    Only their history is read, and only the affected groups are re-aggregated.
    """
    local_changesets = get_local_member_changesets(changesets, members)
    schema = _build_ledger_rows(local_changesets, history).schema
    ledger = AppendTable(folder / "ledger", schema, sort_by="edit_day")
    rollup_table = SummaryTable(
        folder / "rollup",
        ledger,
        ["edit_day", "uid", "quadkey"],
        lambda df: rollup.rollup_with_centroid(df, _MERGED_MEASURES),
    )
    new_ids = materialize(
        local_changesets.select("id").join(ledger.read(), "id", "left_anti")
    )
    new_changesets = lookup_join(
        local_changesets, new_ids, ["id"], "left_semi", spread_by=["id"]
    )
    filtered_history = prefilter(history, new_ids.toDF("changeset"), clustered=True)
    new_ledger_rows = materialize(_build_ledger_rows(new_changesets, filtered_history))
    if not new_ledger_rows.isEmpty():
        ledger.append(new_ledger_rows)
    # This also recovers from a run interrupted between the ledger append and the rollup refresh.
    rollup_table.refresh()
    return rollup_table.read()


def rollup_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = defaults.MERGE_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Merge all new changesets, including late-arriving ones, into the mapper-tile-day rollup.

    If the output folder has no rollup yet, one is bootstrapped from changesets before ``cutoff``.
    The result is equivalent to a full rebuild.
    """
    folder = resolve_output_folder(spark, output)
    changesets, history, members = read_raw_tables(spark, data_dir)
    if not (folder / "rollup").exists():
        is_before_cutoff = F.col("created_at") < F.lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        merge_changesets(folder, changesets.filter(is_before_cutoff), history, members)
    return merge_changesets(folder, changesets, history, members)


def roster_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert membership changes into the stored roster and return the updated roster.

    The latest change per membership takes precedence regardless of arrival order, and replaying
    a batch is idempotent. The first run seeds the roster from the ``members`` table.
    """
    members = read_table(spark, data_dir, "members").distinct()
    members = members.withColumn("seq", F.lit(None).cast("bigint"))
    roster = KeyedTable(
        resolve_output_folder(spark, output) / "roster", members.schema, MEMBERSHIP_KEYS
    )
    roster.replace(members, version=0)

    latest_changes = latest_per_key(
        read_table(spark, data_dir, "member_updates"), MEMBERSHIP_KEYS, "seq"
    )
    roster.upsert(latest_changes, delete_when=F.col("removed"), sequence="seq")
    return roster.read()
