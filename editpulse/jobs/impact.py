"""Programme impact reports: participation by gender, country and reporting period."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse import defaults
from editpulse.functions.numbers import total
from editpulse.jobs.inputs import read_countries, read_edits
from editpulse.operators.frames import union_with_label
from editpulse.plans import gender, layers, periods
from editpulse.plans.countries import aggregate_mapper_months, yearly_totals
from editpulse.plans.edits import join_countries
from editpulse.session import run_concurrently
from editpulse.sinks.files import Export, write_csv
from editpulse.storage.location import Location
from editpulse.storage.scratch import materialize, resolve_output_folder


def _read_edits_with_country(spark: SparkSession, data_dir: str, ds: str) -> DataFrame:
    return join_countries(
        read_edits(spark, data_dir, ds), read_countries(spark, data_dir)
    )


def _export_monthly_gender(placed: DataFrame, folder: Location) -> Export:
    target = folder / "mappers_per_month_with_gender.csv"
    return write_csv(
        gender.compute_monthly_totals(placed), target, order=["month", "gender"]
    )


def _export_gender_totals(placed: DataFrame, folder: Location) -> Export:
    return write_csv(
        gender.compute_totals(placed), folder / "gender_totals.csv", order=["gender"]
    )


def _export_country_totals(placed: DataFrame, year: int, folder: Location) -> Export:
    target = folder / "edits_per_country.csv"
    return write_csv(yearly_totals(placed, year), target, order=["edit_a3"])


def monthly_gender(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Write monthly mapper, chapter and feature counts by gender as CSV."""
    edits_with_country = _read_edits_with_country(spark, data_dir, ds)
    return _export_monthly_gender(
        edits_with_country, resolve_output_folder(spark, output)
    ).read()


def monthly_gender_wide(
    spark: SparkSession, data_dir: str, ds: str = defaults.SNAPSHOT
) -> DataFrame:
    """Pivot monthly mapper counts to one column per gender, for a stacked area chart."""
    return gender.pivot_monthly_mappers(_read_edits_with_country(spark, data_dir, ds))


def gender_totals(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Write all-time mapper, chapter and feature counts by gender, including unknown, as CSV."""
    edits_with_country = _read_edits_with_country(spark, data_dir, ds)
    return _export_gender_totals(
        edits_with_country, resolve_output_folder(spark, output)
    ).read()


def edits_per_country(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    year: int = defaults.REPORT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write one year's mapper, chapter and feature counts per edited country as CSV."""
    edits_with_country = _read_edits_with_country(spark, data_dir, ds)
    return _export_country_totals(
        edits_with_country, year, resolve_output_folder(spark, output)
    ).read()


def impact_report_export(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    year: int = defaults.REPORT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write both gender tables and the country table, then read each back and return its totals."""
    mapper_months = materialize(
        aggregate_mapper_months(_read_edits_with_country(spark, data_dir, ds))
    )
    folder = resolve_output_folder(spark, output)
    exports = run_concurrently(
        spark,
        partial(_export_monthly_gender, mapper_months, folder),
        partial(_export_gender_totals, mapper_months, folder),
        partial(_export_country_totals, mapper_months, year, folder),
    )
    totals = {
        export.name: export.read().agg(
            F.count("*").alias("records"),
            total("mappers").alias("mappers"),
            total(feature_column).alias("features"),
        )
        for export, feature_column in zip(
            exports, ("all_feats", "all_feats", "features_edited")
        )
    }
    return union_with_label(totals, "file")


def slice_summary(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Count active and first-time mappers, chapters, and objects by class for a period."""
    return periods.summarise_period(read_edits(spark, data_dir, ds), start, end)


def period_report(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    min_days: int = defaults.ACTIVE_DAYS,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Format a period's key metrics as lines of text for a programme report."""
    return periods.build_report_lines(
        read_edits(spark, data_dir, ds), min_days, start, end
    )


def top_chapters(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Rank all chapters by the number of features edited in a period."""
    return periods.ranked_chapters(
        periods.filter_by_period(read_edits(spark, data_dir, ds), start, end)
    )


def top_countries_by_new_features(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
    count: int = 15,
) -> DataFrame:
    """Return the home countries whose chapters added the most features in a period."""
    period_edits = periods.filter_by_period(read_edits(spark, data_dir, ds), start, end)
    return periods.top_home_countries(period_edits, count)


def active_contributors(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    min_days: int = defaults.ACTIVE_DAYS,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Return mappers passing the ``min_days`` activity threshold, flagging those active in a period."""
    return periods.active_contributors(
        read_edits(spark, data_dir, ds), min_days, start, end
    )


def edit_concentration(
    spark: SparkSession,
    data_dir: str,
    ds: str = defaults.SNAPSHOT,
    start: date = defaults.PERIOD_START,
    end: date = defaults.PERIOD_END,
) -> DataFrame:
    """Build weighted points for a map of edit density in a period."""
    return layers.build_concentration_markers(
        periods.filter_by_period(read_edits(spark, data_dir, ds), start, end)
    )
