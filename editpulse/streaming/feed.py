"""Streaming jobs over the changeset feed, where records are repeated, unvalidated and unordered."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.operators.joins import lookup_join, measure_bytes
from editpulse.operators.windows import latest_per_key
from editpulse.plans.edits import distinct_chapter_id_count
from editpulse.sources.schemas import BOUNDS
from editpulse.sources.tables import read_table, stream_table
from editpulse.storage.scratch import resolve_output_folder
from editpulse.storage.summaries import SummaryTable
from editpulse.storage.tables import AppendTable, KeyedTable
from editpulse.streaming.runner import run_foreach_batch

# A record that fails RECORD_CHECKS cannot be counted; BBOX_CHECKS only concern its bounding box.
RECORD_CHECKS = {
    "no_id": "id IS NULL",
    "no_created_at": "created_at IS NULL",
    "no_num_changes": "num_changes IS NULL",
    "negative_num_changes": "num_changes < 0",
}
BBOX_CHECKS = {
    "incomplete_box": f"size(array_compact(array({', '.join(BOUNDS)}))) BETWEEN 1 AND 3",
    "swapped_bounds": "min_lat > max_lat OR min_lon > max_lon",
    "out_of_range": "min_lat < -90 OR max_lat > 90 OR min_lon < -180 OR max_lon > 180",
}


def first_failed_check(checks: dict[str, str]) -> Column:
    """Return the name of the first check that a record fails, or null if it passes all of them."""
    return F.coalesce(
        *(F.when(F.expr(predicate), name) for name, predicate in checks.items())
    )


def stream_changeset_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the feed into a copy of the changesets table, quarantining invalid records.

    For each changeset, the valid record with the highest ``seq`` replaces the whole row. Invalid
    records go to the ``quarantine`` table with a ``reason``. Returns the changesets table, with a
    ``hashtags`` column in place of ``tags``.
    """
    folder = resolve_output_folder(spark, output)
    initial = read_table(spark, data_dir, "changesets")
    initial = initial.select(
        "id", F.lit(None).cast("bigint").alias("seq"), *initial.columns[1:]
    )
    table = KeyedTable(folder / "changesets", initial.schema, ["id"])
    table.replace(initial, version=0)

    reason = first_failed_check(RECORD_CHECKS | BBOX_CHECKS)
    feed = stream_table(spark, data_dir, "changeset_feed").withColumn("reason", reason)
    quarantine = AppendTable(folder / "quarantine", feed.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id)
        latest = latest_per_key(batch_df.filter("reason IS NULL"), ["id"], "seq")
        table.upsert(latest, batch_id + 1, sequence="seq")

    run_foreach_batch(feed, folder, write_batch, every)
    return table.read().withColumn("hashtags", F.col("tags")["hashtags"]).drop("tags")


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a daily timeline of member changesets.

    Only the latest version of a changeset is counted, so an update can move it to another day or
    account. Both the old and the new day are then recomputed.
    """
    folder = resolve_output_folder(spark, output)
    updates = (
        stream_table(spark, data_dir, "changeset_feed")
        .filter(first_failed_check(RECORD_CHECKS).isNull())
        .selectExpr(
            "id",
            "seq",
            "uid",
            "date(created_at) AS day",
            "closed_at IS NULL AS open",
            "num_changes",
        )
    )
    details = KeyedTable(folder / "details", updates.schema, ["id"], sort_by="day")
    timeline = SummaryTable(
        folder / "timeline",
        details,
        ["day"],
        lambda df: _aggregate_daily_activity(
            df, read_table(spark, data_dir, "members")
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        details.upsert(
            latest_per_key(batch_df, ["id"], "seq"), batch_id, sequence="seq"
        )
        timeline.refresh()

    run_foreach_batch(updates, folder, write_batch, every)
    return timeline.read()


def _aggregate_daily_activity(changesets: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate member activity by day.

    Each account's daily totals are exploded to one row per chapter. Volumes are summed from the
    first of those rows only, to avoid double counting.
    """
    per_account = changesets.groupBy("day", "uid").agg(
        F.count("*").alias("changesets"),
        F.count_if("open").alias("open_changesets"),
        F.sum("num_changes").alias("changes"),
        F.lit(1).alias("users"),
    )
    memberships = members.select("uid", "chapter_id")
    roster = memberships.groupBy("uid").agg(
        F.collect_set("chapter_id").alias("chapter_ids")
    )
    joined = lookup_join(
        per_account,
        roster,
        ["uid"],
        spread_by=["day"],
        lookup_bytes=2 * measure_bytes(memberships),
    )
    volume_cols = ("changesets", "open_changesets", "changes", "users")
    sum_exprs = (
        F.expr(f"sum({name}) FILTER (WHERE nvl(nth, 0) = 0) AS {name}")
        for name in volume_cols
    )
    per_chapter = joined.selectExpr(
        "*", "posexplode_outer(chapter_ids) AS (nth, chapter_id)"
    )
    return per_chapter.groupBy("day").agg(*sum_exprs, distinct_chapter_id_count())
