"""The snapshot table: zstd Parquet partitioned by ``ds``. Each partition holds the full history."""

import hashlib
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from editpulse.sources.schemas import DAILY_STATS
from editpulse.sources.tables import validate_ds, quoted
from editpulse.storage.location import Location, StagingFolder

logger = logging.getLogger(__name__)


def snapshot_sort_order() -> tuple[Column, Column]:
    """Return the sort order for snapshot files, which lets date filters skip most Parquet pages."""
    return F.desc("edit_day"), F.desc("uid")


def _build_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.select(*DAILY_STATS.names).write.format("parquet")
    return writer.partitionBy("ds").option("compression", "zstd")


class SnapshotStore:
    """A folder of snapshots and its catalog table, whose default name is derived from the path.

    :meth:`create` and :meth:`publish` preserve row order, so their input should be sorted by
    :func:`snapshot_sort_order`.
    """

    def __init__(self, root: Location, table: str | None = None):
        self.root = root.absolute()
        self.spark = root.spark
        digest = hashlib.sha256(str(self.root).encode()).hexdigest()
        self.table = table or f"daily_stats_{digest[:12]}"

    def names(self) -> list[str]:
        """Return the ``ds`` of every snapshot, oldest first."""
        return [
            partition.name.removeprefix("ds=")
            for partition in self.root.children("ds=")
        ]

    def is_published(self, ds: str) -> bool:
        """Return whether :meth:`create` or :meth:`publish` finished writing this snapshot."""
        return self._folder(ds).is_complete()

    def read(self, ds: str) -> DataFrame:
        """Read one snapshot without listing the other partitions."""
        paths = [str(self._folder(ds))] if self._folder(ds).exists() else []
        reader = self.spark.read.schema(DAILY_STATS).option("basePath", str(self.root))
        return reader.parquet(*paths)

    def read_all(self) -> DataFrame:
        """Read all snapshots, adding each row's source path as the ``file`` column."""
        df = self.spark.read.schema(DAILY_STATS).parquet(str(self.root))
        return df.select("*", F.col("_metadata.file_path").alias("file"))

    def exists(self) -> bool:
        """Return whether the root folder is non-empty or the catalog table exists."""
        return bool(self.root.children()) or self.spark.catalog.tableExists(self.table)

    def create(self, df: DataFrame, ds: str) -> None:
        """Create and register the table with its first snapshot. Fail if the table exists."""
        writer = _build_writer(df.withColumn("ds", F.lit(validate_ds(ds))))
        writer.saveAsTable(self.table, mode="errorifexists", path=str(self.root))
        self._folder(ds).mark_complete()

    def copy_in(self, snapshots_df: DataFrame) -> None:
        """Write rows by their ``ds``, overwriting matching partitions once the write completes."""
        self._overwrite(snapshots_df.sortWithinPartitions("ds", *snapshot_sort_order()))

    def _overwrite(self, snapshots_df: DataFrame) -> None:
        if self.root.exists() and not self.root.is_folder():
            raise NotADirectoryError(
                f"{self.root} is a single file, which cannot take snapshots"
            )
        _build_writer(snapshots_df).save(
            str(self.root), mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def add_missing(self, snapshots_df: DataFrame) -> None:
        """Write only the snapshots that are not already in the store."""
        self.copy_in(snapshots_df.filter(~F.col("ds").isin(self.names())))

    def publish(self, df: DataFrame, ds: str) -> None:
        """Write or overwrite the ``ds`` partition, leaving other partitions unchanged."""
        partition = self._folder(ds)
        previous_files = {file.name for file in partition.children("part-")}
        self._overwrite(df.withColumn("ds", F.lit(ds)))
        if previous_files == {file.name for file in partition.children("part-")}:
            # Dynamic partition overwrite is a no-op for an empty snapshot, so overwrite explicitly.
            df.limit(0).write.parquet(
                partition.replaceable(), mode="overwrite", compression="zstd"
            )
        partition.mark_complete()
        logger.info("Published %s", partition)

    def register(self) -> None:
        """Register the table and its partitions in the catalog if they are missing."""
        table = quoted(self.table)
        path = str(self.root).replace("\\", r"\\").replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({DAILY_STATS.toDDL()}) USING parquet "
            f"OPTIONS (compression 'zstd') PARTITIONED BY (ds) LOCATION '{path}'"
        )
        if partitions := " ".join(
            f"PARTITION (ds = '{validate_ds(ds)}')" for ds in self.names()
        ):
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(self.table)

    def _folder(self, ds: str) -> Location:
        return self.root / f"ds={validate_ds(ds)}"


def expire_snapshots(table_copy: StagingFolder) -> None:
    """Delete all but the latest snapshot from a table copy created by this run."""
    for partition in table_copy.children("ds=")[:-1]:
        table_copy.remove_child(partition)
        logger.info("Expired %s", partition)
