"""Jobs that create, publish, copy and validate snapshots."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from editpulse import defaults
from editpulse.functions.hexagons import with_h3_index
from editpulse.jobs.inputs import build_rollup, read_validated_raw_tables
from editpulse.plans import snapshots, timeline
from editpulse.plans.edits import prepare_edits, with_position
from editpulse.session import run_concurrently
from editpulse.sources.tables import (
    has_table,
    read_snapshot,
    read_table,
    resolve_ds,
    table_path,
)
from editpulse.storage.location import Location, StagingFolder, staging_folder
from editpulse.storage.releases import finalize_releases, release, replacing
from editpulse.storage.scratch import materialize, resolve_output_folder
from editpulse.storage.snapshots import SnapshotStore, expire_snapshots

logger = logging.getLogger(__name__)

SMOKE_CHECK_DAYS = 100

WORKING_COPY = "working-copy"


def open_store(folder: Location, table: str | None = None) -> SnapshotStore:
    """Return the snapshot store under ``folder``, laid out so the folder works as a ``data_dir``."""
    return SnapshotStore(
        Location(folder.spark, table_path(str(folder), "daily_stats")), table
    )


def get_next_ds(changesets: DataFrame) -> str | None:
    """Return the ``ds`` for a new snapshot: the latest changeset date across all users, or None."""
    return changesets.agg(F.to_date(F.max("created_at")).cast("string")).first()[0]


def snapshot_first_load(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.FIRST_SNAPSHOT,
    output: str | None = None,
    table: str | None = None,
    inputs: tuple[str, ...] = (),
) -> DataFrame:
    """Create and register the snapshot table from the raw tables, and return yearly totals.

    ``ds`` only labels the snapshot. The job fails if the table already exists.
    """
    read_validated_raw_tables(spark, data_dir, inputs)
    store = open_store(resolve_output_folder(spark, output), table)
    if store.exists():
        raise FileExistsError(
            f"There already is a table {store.table} or data in {store.root}"
        )
    store.create(build_rollup(spark, data_dir, inputs=inputs), ds)
    return snapshots.totals_by_year(spark.table(store.table))


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    incremental: bool = False,
    inputs: tuple[str, ...] = (),
) -> DataFrame:
    """Publish a new snapshot partition from the raw tables, and return totals for every snapshot.

    Snapshots missing from the output folder are backfilled from the data folder. A rerun, even
    after an interruption, overwrites only the new snapshot. If the history only grows by new files,
    use ``incremental`` to skip the files that an earlier run has processed.
    """
    changesets, *_ = read_validated_raw_tables(spark, data_dir, inputs)
    folder = resolve_output_folder(spark, output)
    store = open_store(folder, table)
    steps = [
        partial(build_rollup, spark, data_dir, folder if incremental else None, inputs)
    ]
    if has_table(spark, data_dir, "daily_stats"):
        steps.append(
            partial(store.add_missing, read_table(spark, data_dir, "daily_stats"))
        )
    rollup, *_ = run_concurrently(spark, *steps)
    if ds := get_next_ds(changesets):
        store.publish(rollup, ds)
    store.register()
    return snapshots.totals_by_snapshot(spark.table(store.table))


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot table's files by ``ds`` to find unexpected, stale or small files."""
    return snapshots.build_file_inventory(read_table(spark, data_dir, "daily_stats"))


def snapshot_quality_checks(
    spark: SparkSession, data_dir: str, ds: str | None = None
) -> DataFrame:
    """Count incomplete or inconsistent rows in one snapshot, or in all snapshots by default."""
    df = (
        read_snapshot(spark, data_dir, ds)
        if ds
        else read_table(spark, data_dir, "daily_stats")
    )
    return snapshots.count_quality_violations(df)


def _summarize_snapshots(root: Location) -> DataFrame:
    metrics = F.count("*").alias("rows_before"), F.count_distinct("file").alias(
        "files_before"
    )
    return materialize(SnapshotStore(root).read_all().groupBy("ds").agg(*metrics))


def _get_snapshot_fingerprint(snapshot: DataFrame) -> Row:
    """Return a snapshot's ``ds``, row count and checksum, to detect a republish with changed rows."""
    return snapshot.agg(
        F.max("ds"), F.count("*"), F.sum(F.hash(*snapshots.ROW_LABELS))
    ).first()


def snapshot_expiry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a working copy of the snapshot table that retains only the latest snapshot.

    Readers of the ``working-copy`` folder need no ``ds`` filter. The job is idempotent, and copies
    again only if the latest snapshot has changed. Returns counts for each snapshot in the copy
    before and after expiry.
    """
    folder = resolve_output_folder(spark, output)
    stats = read_table(spark, data_dir, "daily_stats")
    finalize_releases(folder)
    store = SnapshotStore(folder / WORKING_COPY)
    read_latest = partial(read_snapshot, spark, data_dir, "latest")
    if store.root.is_complete() and _get_snapshot_fingerprint(
        store.read_all()
    ) == _get_snapshot_fingerprint(read_latest()):
        before_df = _summarize_snapshots(store.root)
    else:
        store.root.replaceable()
        with staging_folder(folder) as staging:
            staged_copy = StagingFolder(staging, "copy")
            SnapshotStore(staged_copy).copy_in(stats)
            before_df = _summarize_snapshots(staged_copy)
            expire_snapshots(staged_copy)
            staged_copy.mark_complete()
            staged_copy.move_to(staging / WORKING_COPY)
            release(staging / WORKING_COPY, folder)

    if len(remaining := store.names()) > 1:
        raise RuntimeError(
            f"{store.root} still holds the snapshots {', '.join(remaining)}"
        )
    total_features = F.expr("sum(new_features + edited_features) AS all_feats_after")
    after_df = (
        store.read_all()
        .groupBy("ds")
        .agg(F.count("*").alias("rows_after"), total_features)
    )
    flagged_df = before_df.withColumn("kept", F.col("ds").isin(remaining))
    return flagged_df.join(after_df, "ds", "left").fillna(0)


def ensure_extract(
    spark: SparkSession, data_dir: str, ds: str, folder: Location
) -> DataFrame:
    """Return a snapshot's extract from ``folder``, writing it first unless a complete one exists.

    An empty extract is never reused, since it may have been written before its snapshot landed.
    """
    ds = resolve_ds(spark, data_dir, ds)
    target = folder / f"extract_{ds}.parquet"
    extract = snapshots.build_extract(read_snapshot(spark, data_dir, ds))
    read_extract = partial(spark.read.schema(extract.schema).parquet, str(target))
    if target.is_complete() and not read_extract().isEmpty():
        logger.info("Using the existing %s", target)
    else:
        with replacing(target) as staging:
            extract.write.parquet(str(staging), compression="zstd")
            staging.mark_complete()
    return read_extract()


def snapshot_extract(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Materialize a snapshot with decoded points, cells and hexagons for the exports to reuse."""
    extract = ensure_extract(spark, data_dir, ds, resolve_output_folder(spark, output))
    return extract.select(*snapshots.ROW_LABELS, "lon", "lat", "cell")


def hex_cell_index(
    spark: SparkSession, data_dir: str, ds: str = defaults.SNAPSHOT, resolution: int = 8
) -> DataFrame:
    """Return each snapshot row with the H3 index of its centroid, as a join key for other H3 data."""
    points = with_position(read_snapshot(spark, data_dir, ds))
    return with_h3_index(points.select(*snapshots.ROW_LABELS, "lon", "lat"), resolution)


def snapshot_smoke_check(
    spark: SparkSession, data_dir: str, ds: str = defaults.PREVIOUS_SNAPSHOT
) -> DataFrame:
    """Smoke-test a published snapshot by reporting its row count and first 100 days of activity.

    Only the snapshot's partition directory is read. If the table has no such directory, as in an
    unpartitioned export, the snapshot is first copied into one.
    """
    ds = resolve_ds(spark, data_dir, ds)
    store = open_store(Location(spark, data_dir))
    if ds not in store.names():
        store = open_store(resolve_output_folder(spark, None))
        store.copy_in(read_snapshot(spark, data_dir, ds))
    snapshot = store.read(ds)
    first_days = (
        timeline.daily_activity(prepare_edits(snapshot))
        .orderBy("day")
        .limit(SMOKE_CHECK_DAYS)
    )
    row_count = snapshot.agg(F.count("*")).scalar().alias("snapshot_rows")
    return first_days.select("day", row_count, *first_days.columns[1:])


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: str = defaults.PREVIOUS_SNAPSHOT,
    new: str = defaults.SNAPSHOT,
) -> DataFrame:
    """Report rows added, removed or changed between two snapshots, per mapper, tile and day."""
    return snapshots.diff(
        read_snapshot(spark, data_dir, old), read_snapshot(spark, data_dir, new)
    )


def overall_counts(
    spark: SparkSession, data_dir: str, ds: str = defaults.SNAPSHOT
) -> DataFrame:
    """Report a snapshot's latest day and counts of rows, missing geometries, mappers and chapters."""
    return snapshots.overall_counts(read_snapshot(spark, data_dir, ds))
