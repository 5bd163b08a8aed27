"""Streaming jobs that process new files in the snapshot table."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse import defaults
from editpulse.functions.dates import mid_month
from editpulse.functions.numbers import sum_columns
from editpulse.plans.edits import (
    distinct_chapter_name_count,
    prepare_edits,
    distinct_mapper_count,
)
from editpulse.plans.mappers import compute_milestones
from editpulse.sources.tables import stream_table
from editpulse.storage.location import Location
from editpulse.storage.scratch import resolve_output_folder
from editpulse.storage.summaries import SummaryTable
from editpulse.storage.tables import AppendTable
from editpulse.streaming.runner import run_foreach_batch, upsert_aggregate

# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def stream_snapshot_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh the website's monthly series as new snapshot files arrive.

    The series reflects the latest snapshot seen so far. That snapshot's first file overwrites all
    existing months, and files from older snapshots are then ignored. Processed files remain counted
    if they are moved, but republishing a snapshot resets the series.
    """
    folder = resolve_output_folder(spark, output)
    # Rows without a centroid are excluded from monthly totals, but still signal a new snapshot.
    stats = stream_table(spark, data_dir, "daily_stats").select(
        "ds",
        F.col("_metadata.file_path").alias("file"),
        F.when(F.col("centroid").isNotNull(), mid_month("edit_day")).alias("month"),
        "uid",
        "chapter",
        F.expr("new_features + edited_features AS all_feats"),
    )
    details = AppendTable(folder / "details", stats.schema, sort_by="month")
    series = SummaryTable(folder / "series", details, ["month"], _aggregate_by_month)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The details table holds a single snapshot, so any row gives the current ds.
        current = details.read().select("ds").first()
        incoming = batch_df.select("ds", "file").orderBy(F.desc("ds")).first()
        if incoming and (not current or incoming.ds >= current.ds):
            overwrite = (
                not current
                or current.ds < incoming.ds
                or _is_snapshot_overwrite(incoming.file, details.read())
            )
            commit = details.replace if overwrite else details.append
            commit(
                _preaggregate_batch(batch_df.filter(F.col("ds") == incoming.ds)),
                batch_id,
            )
        series.refresh()

    run_foreach_batch(stats, folder, write_batch, every)
    return series.read()


def _is_snapshot_overwrite(file_path: str, details: DataFrame) -> bool:
    """Return whether a file is from a new write that replaced all processed snapshot files."""
    write_id_match = _WRITE_ID.search(file_path.rpartition("/")[2])
    if not write_id_match:
        return False
    spark = details.sparkSession
    files = details.select("file").dropna().toLocalIterator()
    return not any(
        write_id_match[0] in uri or Location(spark, unquote(uri)).exists()
        for (uri,) in files
    )


def _preaggregate_batch(rows: DataFrame) -> DataFrame:
    """Aggregate by month, mapper and chapter, plus one row with a null month per source file."""
    grouping_sets = [["ds", "month", "uid", "chapter"], ["ds", "file"]]
    return rows.groupingSets(
        grouping_sets, "ds", "file", "month", "uid", "chapter"
    ).agg(*sum_columns("all_feats"))


def _aggregate_by_month(rows: DataFrame) -> DataFrame:
    by_month = rows.dropna(subset="month").groupBy("month", "ds")
    return by_month.agg(
        *sum_columns("all_feats"),
        distinct_mapper_count("users"),
        distinct_chapter_name_count()
    )


def stream_contributor_milestones(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    min_days: int = defaults.ACTIVE_DAYS,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record when members reach ``min_days`` mapping days and qualify as active contributors.

    The state holds each mapper's set of days, so late data can move a milestone earlier.
    """
    snapshot = stream_table(spark, data_dir, "daily_stats").filter(F.col("ds") == ds)
    milestones = compute_milestones(prepare_edits(snapshot), min_days)
    return upsert_aggregate(
        milestones, resolve_output_folder(spark, output) / "milestones", ["uid"], every
    )
