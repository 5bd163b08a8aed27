"""Streaming jobs over the changesets table, where each changeset arrives exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.dates import mid_month
from editpulse.functions.numbers import sum_columns, total
from editpulse.operators.centroids import build_agg_exprs
from editpulse.plans import campaigns, rollup
from editpulse.plans.changesets import (
    COUNTER_RULES,
    IS_COUNTED,
    filter_by_members,
    get_changeset_centres,
    described,
)
from editpulse.plans.edits import build_country_index, distinct_mapper_count
from editpulse.sources.tables import read_table, stream_table
from editpulse.storage.scratch import resolve_output_folder
from editpulse.streaming.runner import upsert_aggregate, maintain_summary


def stream_tile_day_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain edit volumes, bounds and centroids per mapper, tile and day.

    Partial aggregates are stored per centre, so a centre repeated in a later batch counts once.
    """
    measures = rollup.VOLUME_MEASURES | rollup.EXTENT_MEASURES
    centre_keys = [*rollup.GROUP, "lon", "lat"]
    changesets = rollup.to_rollup_rows(
        get_changeset_centres(stream_table(spark, data_dir, "changesets"))
    )

    def aggregate_by_centre(batch_df: DataFrame) -> DataFrame:
        member_changesets = filter_by_members(
            batch_df, read_table(spark, data_dir, "members")
        )
        return member_changesets.groupBy(*centre_keys).agg(*build_agg_exprs(measures))

    return maintain_summary(
        changesets.select("id", *centre_keys, *measures),
        resolve_output_folder(spark, output) / "rollup",
        ["edit_day", "uid", "quadkey"],
        every,
        condense=aggregate_by_centre,
        summarise=lambda df: rollup.rollup_with_centroid(df, measures),
    )


def stream_changeset_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count elements per member changeset from the separate changeset and history streams.

    The streams are unioned and aggregated instead of joined, so either may arrive first and the
    state holds one row per changeset rather than one per element version.
    """
    counters = (
        "new_features",
        "edited_features",
        "edited_elements",
        "deleted_elements",
    )
    changesets = described(stream_table(spark, data_dir, "changesets"))
    history = stream_table(spark, data_dir, "planet_history").filter(IS_COUNTED)
    flag_exprs = (f"int({COUNTER_RULES[name]}) AS {name}" for name in counters)
    combined = changesets.selectExpr("id AS changeset", "uid", "edit_day").unionByName(
        history.selectExpr("changeset", "true AS counted", *flag_exprs),
        allowMissingColumns=True,
    )
    totals = combined.groupBy("changeset").agg(
        *(F.max(name).alias(name) for name in ("uid", "edit_day", "counted")),
        *(total(name).alias(name) for name in counters),
    )
    return upsert_aggregate(
        totals.filter("counted").drop("counted"),
        resolve_output_folder(spark, output) / "totals",
        ["changeset"],
        every,
        select=lambda df: filter_by_members(
            df, read_table(spark, data_dir, "members"), ["changeset"]
        ),
    )


def stream_hashtag_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track campaigns: aggregate all accounts' changesets by hashtag in sliding weekly windows."""
    windows = campaigns.campaign_windows(stream_table(spark, data_dir, "changesets"))
    location = resolve_output_folder(spark, output) / "windows"
    return upsert_aggregate(windows, location, ["window_start", "hashtag"], every)


def stream_country_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly totals of member changesets for each country that contains their centre.

    Partial aggregates are stored per mapper to keep the distinct mapper count exact.
    """
    keys = ["month", "edit_a3"]
    country_index = build_country_index(read_table(spark, data_dir, "countries"))
    changesets = get_changeset_centres(stream_table(spark, data_dir, "changesets"))
    changesets = changesets.withColumn("month", mid_month("edit_day"))

    def aggregate_by_mapper(batch_df: DataFrame) -> DataFrame:
        with_country = country_index.join(
            filter_by_members(batch_df, read_table(spark, data_dir, "members"))
        )
        return with_country.groupBy(*keys, "uid").agg(
            F.count("*").alias("changesets"), F.sum("num_changes").alias("changes")
        )

    return maintain_summary(
        changesets.select("id", "uid", "month", "num_changes", "lon", "lat"),
        resolve_output_folder(spark, output) / "totals",
        keys,
        every,
        condense=aggregate_by_mapper,
        summarise=lambda df: df.groupBy(*keys).agg(
            *sum_columns("changesets", "changes"), distinct_mapper_count()
        ),
    )
