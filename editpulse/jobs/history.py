"""Jobs that analyse the element history of all accounts, including non-members."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from editpulse import defaults
from editpulse.plans import history
from editpulse.sources.tables import read_table, read_tables
from editpulse.storage.releases import replacing
from editpulse.storage.scratch import resolve_output_folder


def nodes_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count node versions per country and year, using each version's own coordinates."""
    return history.nodes_per_country(
        *read_tables(spark, data_dir, "planet_history", "countries")
    )


def feature_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members' buildings, highways and amenities that are modified by others or deleted."""
    return history.feature_survival(
        *read_tables(spark, data_dir, "planet_history", "members")
    )


def mapper_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score each account's influence by how much others build on its edits. Scores sum to 1."""
    return history.compute_influence_scores(
        *read_tables(spark, data_dir, "planet_history", "members"), iterations
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find frequent tags, which show what is mapped besides buildings, highways and amenities."""
    return history.frequent_tags(read_table(spark, data_dir, "planet_history"), share)


def member_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tags added, removed or modified by members, per year and tag key."""
    return history.tag_changes(
        *read_tables(spark, data_dir, "planet_history", "members")
    )


def map_state_extract(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = defaults.MAP_TIMESTAMP,
    output: str | None = None,
) -> DataFrame:
    """Write the full map as of ``moment``, flagging elements that members created or last edited.

    The table is named after the timestamp and replaces any existing one once the write completes.
    """
    tables = read_tables(spark, data_dir, "planet_history", "members")
    map_state = history.get_map_state_as_of(*tables, moment)
    folder = resolve_output_folder(spark, output)
    target = folder / f"map_{moment.isoformat().replace(':', '')}.parquet"
    with replacing(target) as staging:
        map_state.write.parquet(str(staging), compression="zstd")
    return spark.read.schema(map_state.schema).parquet(str(target))
