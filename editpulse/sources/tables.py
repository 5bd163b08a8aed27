"""Readers for a data folder, where each table is a Parquet file or folder ``<table>.parquet``."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.sources.schemas import DAILY_STATS, TABLES
from editpulse.storage.location import Location

logger = logging.getLogger(__name__)

LATEST = "latest"

# Source tables for every snapshot.
RAW_TABLES = ("changesets", "planet_history", "members")

# Maximum input size per streaming micro-batch.
BATCH_BYTES = 64 * 2**30

# By default a stream skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def quoted(name: str) -> str:
    """Quote a catalog table name, optionally database-qualified, for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return Location(spark, table_path(data_dir, table)).exists()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_raw_tables(
    spark: SparkSession, data_dir: str | None, names: Sequence[str] = ()
) -> list[DataFrame]:
    """Read changesets, history and members from the data folder or the catalog tables ``names``."""
    if not names:
        return read_tables(spark, data_dir, *RAW_TABLES)
    if len(names) != len(RAW_TABLES):
        raise ValueError(f"Name one catalog table for each of {', '.join(RAW_TABLES)}")
    return [
        read_catalog_table(spark, name, table) for name, table in zip(names, RAW_TABLES)
    ]


def read_catalog_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Refresh and read the catalog table ``name``, conformed to the schema of ``table``."""
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    _check_columns(df, name, table)
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in TABLES[table])
    )


def require_columns(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Fail if a table lacks a declared column, which Spark would otherwise read as all null."""
    for table in tables:
        _check_columns(spark.read.parquet(table_path(data_dir, table)), table, table)


def _check_columns(rows: DataFrame, name: str, table: str) -> None:
    if missing := [
        column for column in TABLES[table].names if column not in rows.columns
    ]:
        raise ValueError(f"Table {name} lacks the columns {', '.join(missing)}")


def read_snapshot(spark: SparkSession, data_dir: str, ds: str) -> DataFrame:
    """Read one ``daily_stats`` snapshot, selected by date or as ``latest``.

    Each snapshot holds the full history, so reading two at once would double-count. If the
    snapshot has its own partition folder, the files of other partitions are not listed.
    """
    resolved_ds = resolve_ds(spark, data_dir, ds)
    table = Location(spark, table_path(data_dir, "daily_stats"))
    partition = table / f"ds={resolved_ds}"
    if table.is_folder() and partition.exists():
        return (
            spark.read.schema(DAILY_STATS)
            .option("basePath", str(table))
            .parquet(str(partition))
        )
    if table.children("ds="):
        logger.warning("There is no snapshot %s in %s", resolved_ds, table)
    return read_table(spark, data_dir, "daily_stats").filter(F.col("ds") == resolved_ds)


def require_snapshot(spark: SparkSession, data_dir: str, ds: str) -> None:
    """Fail unless the snapshot has rows or was published as an empty snapshot."""
    resolved_ds = resolve_ds(spark, data_dir, ds)
    partition = (
        Location(spark, table_path(data_dir, "daily_stats")) / f"ds={resolved_ds}"
    )
    if (
        read_snapshot(spark, data_dir, resolved_ds).isEmpty()
        and not partition.is_complete()
    ):
        raise LookupError(f"There is no snapshot {ds} in {partition.parent}")


def validate_ds(ds: str) -> str:
    """Validate that ``ds`` is a yyyy-MM-dd date, since it is interpolated into paths and SQL."""
    if date.fromisoformat(ds).isoformat() != ds:
        raise ValueError(f"A snapshot is named by a date as yyyy-MM-dd, not {ds!r}")
    return ds


def resolve_ds(spark: SparkSession, data_dir: str, ds: str) -> str:
    """Resolve ``ds`` to a date. ``latest`` falls back to today if there are no snapshots."""
    if ds == LATEST:
        ds = _latest_ds(spark, data_dir) or date.today().isoformat()
    return validate_ds(ds)


def _latest_ds(spark: SparkSession, data_dir: str) -> str | None:
    table = Location(spark, table_path(data_dir, "daily_stats"))
    for partition in reversed(table.children("ds=")):
        if any(not entry.name.startswith(("_", ".")) for entry in partition.children()):
            return partition.name.removeprefix("ds=")
    return read_table(spark, data_dir, "daily_stats").agg(F.max("ds")).first()[0]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table found in the data folder as a temporary view of the same name."""
    for table in TABLES:
        if has_table(spark, data_dir, table):
            read_table(spark, data_dir, table).createOrReplaceTempView(table)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's files, up to ``BATCH_BYTES`` per micro-batch but at least one file."""
    path = table_path(data_dir, table)
    if not Location(spark, path).is_folder():
        # The file source accepts a folder or a glob pattern, but not the path of a single file.
        path = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(TABLES[table])
    return reader.options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)
