"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import logging
import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from editpulse.storage.location import Location, StagingFolder

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="editpulse-")


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = f"file:{_local_folder()}"
    return Location(spark, folder)


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return the requested output folder, defaulting to a new one under the shared folder."""
    folder = (
        Location(spark, output)
        if output
        else StagingFolder(get_shared_folder(spark), "output")
    )
    logger.info("Writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table, deleted on application exit, and read it back.

    Useful for results that are read several times: each reader benefits from column pruning, and
    the optimiser sees the actual size.
    """
    spark = df.sparkSession
    folder = StagingFolder(get_shared_folder(spark), "scratch")
    df.write.parquet(str(folder))
    folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(str(folder))


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` with a reliable checkpoint; faster for small results."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(str(get_shared_folder(df.sparkSession)))
    return df.checkpoint()
