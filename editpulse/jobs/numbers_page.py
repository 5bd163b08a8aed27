"""Exports for the website's numbers page: chapter list, monthly series and top countries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse import defaults
from editpulse.functions.dates import day_from_epoch_millis, epoch_millis
from editpulse.jobs.inputs import read_countries, read_edits, resolve_report_date
from editpulse.operators.frames import union_with_label
from editpulse.plans import chapters, timeline
from editpulse.plans.countries import rank_most_edited
from editpulse.session import run_concurrently
from editpulse.sinks.files import Export, write_json_array
from editpulse.storage.location import Location
from editpulse.storage.scratch import checkpoint, resolve_output_folder

TOP_COUNTRIES = 15


def export_chapters(rows: DataFrame, folder: Location) -> Export:
    chapter_index = chapters.index(rows).withColumnRenamed(
        "chapter_name", "Chapter Name"
    )
    sorted_index = chapter_index.orderBy(
        F.asc_nulls_last("chapter"), F.asc_nulls_last("chapter_id")
    )
    return write_json_array(
        sorted_index, folder / "chapters_and_uids.jsonp", before="var chapters = "
    )


def export_months(rows: DataFrame, today: date, folder: Location) -> list[Export]:
    """Write the monthly series for each period, using a single pass over the edits."""
    monthly_totals = checkpoint(timeline.aggregate_complete_months(rows, today))

    def export_period(period: str) -> Export:
        # There is only one row per month, so coalesce to avoid a distributed sort.
        sorted_totals = (
            timeline.filter_months_by_period(monthly_totals, today, period)
            .coalesce(1)
            .orderBy("month")
        )
        records = sorted_totals.withColumn("month", epoch_millis("month"))
        return write_json_array(records, folder / f"monthly_activity_{period}.json")

    return run_concurrently(
        folder.spark, *(partial(export_period, period) for period in timeline.PERIODS)
    )


def _read_monthly_export(export: Export) -> DataFrame:
    return export.read().withColumn("month", day_from_epoch_millis(F.col("month")))


def export_top_countries(
    rows: DataFrame, countries: DataFrame, today: date, folder: Location
) -> Export:
    # Each pair mixes a string and a number, which requires an array of variants.
    pairs = F.expr("""
        transform(
            sort_array(collect_list(struct(rank, edit_country, all_feats))),
            entry -> array(entry.edit_country::variant, entry.all_feats::variant)
        ) AS top_countries
    """)
    records = (
        rank_most_edited(rows, countries, today, TOP_COUNTRIES)
        .groupBy("month")
        .agg(pairs)
    )
    return write_json_array(
        records.orderBy("month"), folder / "top_edited_countries.json"
    )


def export_numbers_page(
    rows: DataFrame, countries: DataFrame, today: date, folder: Location
) -> list[Export]:
    """Write the chapter list, the monthly series and the top countries concurrently."""
    chapter_export, monthly_exports, country_export = run_concurrently(
        folder.spark,
        partial(export_chapters, rows, folder),
        partial(export_months, rows, today, folder),
        partial(export_top_countries, rows, countries, today, folder),
    )
    return [chapter_export, *monthly_exports, country_export]


def chapters_index(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Write the list of chapters with edits as a script that the website includes."""
    export = export_chapters(
        read_edits(spark, data_dir, ds), resolve_output_folder(spark, output)
    )
    return export.read().withColumnRenamed("Chapter Name", "chapter_name")


def monthly_activity(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    today: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write totals for complete months as JSON: all time, the last 1200 days and the last year."""
    today = resolve_report_date(spark, data_dir, ds, today)
    monthly_exports = export_months(
        read_edits(spark, data_dir, ds), today, resolve_output_folder(spark, output)
    )
    return union_with_label(
        dict(zip(timeline.PERIODS, map(_read_monthly_export, monthly_exports))),
        "period",
    )


def top_edited_countries(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    today: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the fifteen most edited countries of each recent month as JSON."""
    export = export_top_countries(
        read_edits(spark, data_dir, ds),
        read_countries(spark, data_dir),
        resolve_report_date(spark, data_dir, ds, today),
        resolve_output_folder(spark, output),
    )
    pairs = export.read().select(
        "month", F.posexplode("top_countries").alias("place", "pair")
    )
    return pairs.selectExpr(
        "month",
        "place + 1 AS rank",
        "pair[0]::string AS edit_country",
        "pair[1]::bigint AS all_feats",
    )


def numbers_page_export(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    today: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all five numbers page files, then read each back and return its summary metrics.

    ``total`` sums new buildings for the monthly files and all listed features for the country file.
    """
    exports = export_numbers_page(
        read_edits(spark, data_dir, ds),
        read_countries(spark, data_dir),
        resolve_report_date(spark, data_dir, ds, today),
        resolve_output_folder(spark, output),
    )
    chapter_export, *monthly_exports, country_export = exports
    feature_total_expr = (
        "aggregate(top_countries, 0L, (sum, pair) -> sum + pair[1]::bigint)"
    )
    export_dfs = [
        chapter_export.read().selectExpr(
            "date(NULL) AS month", "bigint(NULL) AS amount"
        ),
        *(
            _read_monthly_export(export).selectExpr("month", "new_buildings AS amount")
            for export in monthly_exports
        ),
        country_export.read().selectExpr("month", f"{feature_total_expr} AS amount"),
    ]
    metrics = (
        F.count("*").alias("records"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("amount").alias("total"),
    )
    return union_with_label(
        {export.name: df.agg(*metrics) for export, df in zip(exports, export_dfs)},
        "file",
    )
