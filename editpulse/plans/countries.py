"""Member activity by country, based on a spatial join of edit centroids to country polygons."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.dates import first_month_after, in_period
from editpulse.functions.numbers import sum_columns
from editpulse.operators.medians import exact_medians
from editpulse.operators.polygons import PolygonIndex
from editpulse.operators.windows import top_n, top_n_per_group
from editpulse.plans.edits import (
    CLASSES,
    distinct_chapter_name_count,
    build_country_index,
    join_countries,
    distinct_mapper_count,
    with_position,
)
from editpulse.sources.schemas import COUNTRY_COLUMNS
from editpulse.storage.scratch import materialize

# A month is recent if its 15th is less than this many days before the current month starts.
RECENT_DAYS = 90

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def attribute_to_countries(edits: DataFrame, countries: DataFrame) -> DataFrame:
    return join_countries(edits, countries, *COUNTRY_COLUMNS).select(
        "edit_day",
        "uid",
        "chapter_id",
        "quadkey",
        "all_feats",
        "lon",
        "lat",
        *COUNTRY_COLUMNS
    )


def filter_by_continent(
    edits: DataFrame, countries: DataFrame, continent: str, after: date
) -> DataFrame:
    """Return edits in ``continent`` after the given date, with one row per matching country."""
    filtered = edits.filter(F.col("edit_day") > after)
    return join_countries(
        filtered, countries.filter(F.col("edit_continent") == continent)
    )


def _recent_totals(edits: DataFrame, index: PolygonIndex, today: date) -> DataFrame:
    start = first_month_after(today.replace(day=1) - timedelta(RECENT_DAYS))
    recent = index.join(with_position(edits.filter(F.col("edit_day") >= start)))
    return recent.groupBy("month", "edit_country").agg(*sum_columns("all_feats"))


def rank_most_edited(
    edits: DataFrame, countries: DataFrame, today: date, n: int
) -> DataFrame:
    """Return the top ``n`` countries by features per recent month, including the current month."""
    totals = _recent_totals(
        edits, build_country_index(countries, "edit_country"), today
    )
    ranked = top_n_per_group(
        totals, ["month"], [F.desc("all_feats"), "edit_country"], n
    )
    return ranked.select("month", "rank", "edit_country", "all_feats")


def chapters_in_top_country(
    edits: DataFrame, countries: DataFrame, today: date, n: int
) -> DataFrame:
    """Rank the top ``n`` chapters by all-time features in the latest recent month's top country."""
    index = build_country_index(countries, "edit_country")
    totals = _recent_totals(edits, index, today)
    top_country = totals.orderBy(
        F.desc("month"), F.desc("all_feats"), "edit_country"
    ).limit(1)
    country_edits = index.join(with_position(edits.dropna(subset="chapter"))).filter(
        F.col("edit_country") == top_country.select("edit_country").scalar()
    )
    chapters = country_edits.groupBy("edit_country", "chapter").agg(
        distinct_mapper_count(), *sum_columns("all_feats")
    )
    return top_n(chapters, [F.desc("all_feats"), "chapter"], n)


def aggregate_mapper_months(country_edits: DataFrame) -> DataFrame:
    """Pre-aggregate edits to the grain that reports need: month, country and mapper attributes."""
    return country_edits.groupBy(
        "month", "edit_a3", "uid", "chapter_id", "chapter", "gender"
    ).agg(F.min("edit_day").alias("edit_day"), *sum_columns("all_feats", *CLASSES))


def yearly_totals(country_edits: DataFrame, year: int) -> DataFrame:
    """Compute per-country totals for ``year`` from edits already joined to countries."""
    return (
        country_edits.filter(
            in_period(F.col("edit_day"), date(year, 1, 1), date(year + 1, 1, 1))
        )
        .groupBy("edit_a3")
        .agg(
            distinct_mapper_count(),
            distinct_chapter_name_count(),
            F.sum("all_feats").alias("features_edited"),
        )
        .withColumn("year", F.lit(year))
    )


def median_distances(
    edits: DataFrame, countries: DataFrame, continents: Sequence[str]
) -> DataFrame:
    """Compute the monthly median distance from campus, with one snake_case column per continent."""
    keys = ["month", "edit_continent"]
    # Null out distances on other continents instead of filtering, so their months still get a row.
    km = F.when(F.col("edit_continent").isin(*continents), F.col("km_to_university"))
    distances = join_countries(edits, countries, "edit_continent").select(
        *keys, km.alias("km")
    )
    medians = exact_medians(materialize(distances), keys, "km")
    wide = (
        medians.groupBy("month")
        .pivot("edit_continent", list(continents))
        .agg(F.max("median"))
    )
    return wide.toDF(*(name.lower().replace(" ", "_") for name in wide.columns))


def distance_quantiles(edits: DataFrame, countries: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of the distance from campus in one pass using small sketches."""
    distances = join_countries(
        edits.dropna(subset="km_to_university"), countries, "edit_continent"
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "km_to_university", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return distances.groupBy("month", "edit_continent").agg(
        F.count("*").alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles))
    )


def local_editing(edits: DataFrame, countries: DataFrame) -> DataFrame:
    """Split each chapter's features into home, abroad and unmatched, counting each edit once.

    An edit on a border matches several countries, but at most one is the home country. Home and
    unmatched features can therefore be summed directly, and the abroad total is the remainder.
    """
    chapter_edits = edits.dropna(subset="chapter_id")
    joined = build_country_index(countries, "edit_country").join(
        with_position(chapter_edits), "left"
    )
    subtotals = joined.groupBy("chapter_id").agg(
        F.expr("sum(if(edit_country = country, all_feats, 0)) AS home_feats"),
        F.expr("sum(if(edit_country IS NULL, all_feats, 0)) AS unplaced_feats"),
    )
    totals = exact_medians(
        chapter_edits, ["chapter_id"], "km_to_university", *sum_columns("all_feats")
    )
    return totals.join(subtotals, "chapter_id").selectExpr(
        "chapter_id",
        "home_feats",
        "all_feats - home_feats - unplaced_feats AS abroad_feats",
        "unplaced_feats",
        "median AS median_km",
    )
