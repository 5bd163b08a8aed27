"""Reports over a date range, with an inclusive start and an exclusive end."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.dates import in_period
from editpulse.functions.numbers import sum_columns, total
from editpulse.operators.windows import top_n
from editpulse.plans.edits import (
    CLASSES,
    distinct_chapter_name_count,
    distinct_mapper_count,
)
from editpulse.plans.mappers import get_first_edit_days
from editpulse.plans.timeline import growth_totals


def filter_by_period(edits: DataFrame, start: date, end: date) -> DataFrame:
    return edits.filter(in_period(F.col("edit_day"), start, end))


def _feature_class_totals(prefix: str) -> list[Column]:
    columns = [f"{prefix}_{name}" for name in CLASSES]
    other = F.expr(" - ".join([f"{prefix}_features", *columns]))
    return [
        *(total(name).alias(name) for name in columns),
        total(other).alias(f"{prefix}_other"),
    ]


def summarise_period(edits: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row with the period's mapper, chapter, first-time mapper and feature counts."""
    new_mappers = (
        get_first_edit_days(edits)
        .filter(in_period(F.col("first_day"), start, end))
        .agg(F.count("*"))
    )
    metrics = filter_by_period(edits, start, end).agg(
        distinct_mapper_count(),
        distinct_chapter_name_count(),
        *_feature_class_totals("new"),
        *_feature_class_totals("edited"),
    )
    return metrics.select(
        "mappers",
        "chapters",
        new_mappers.scalar().alias("new_mappers"),
        *metrics.columns[2:],
    )


def ranked_chapters(edits: DataFrame) -> DataFrame:
    """Rank chapters by feature count. An unpartitioned window is safe for a few hundred rows."""
    counters = ("new_features", "edited_features", "sum_edits", "all_feats")
    chapters = (
        edits.dropna(subset="chapter")
        .groupBy("chapter")
        .agg(
            distinct_mapper_count(),
            *sum_columns(*counters, "highways", "buildings", "amenities"),
        )
    )
    rank = F.row_number().over(Window.orderBy(F.desc("all_feats"), "chapter"))
    return chapters.select("chapter", rank.alias("rank"), *chapters.columns[1:])


def top_home_countries(edits: DataFrame, limit: int) -> DataFrame:
    """Return the top chapter home countries by new features, regardless of edit location."""
    countries = growth_totals(edits.dropna(subset="country"), "country")
    return top_n(countries, [F.desc("new_features"), "country"], limit)


def _get_regular_mappers(
    edits: DataFrame, min_days: int, start: date, end: date
) -> DataFrame:
    per_mapper = edits.groupBy("uid").agg(
        F.count_distinct("edit_day").alias("days"),
        F.bool_or(in_period(F.col("edit_day"), start, end)).alias("active_in_slice"),
    )
    return per_mapper.filter(F.col("days") >= min_days)


def _regular_mapper_counts() -> Column:
    active_count = F.count_if("active_in_slice").alias("contributors_in_slice")
    return F.struct(F.count("*").alias("contributors"), active_count)


def active_contributors(
    edits: DataFrame, min_days: int, start: date, end: date
) -> DataFrame:
    """Return mappers with at least ``min_days`` total days, flagged if active in the period."""
    mappers = _get_regular_mappers(edits, min_days, start, end)
    with_counts = mappers.withColumn(
        "counts", mappers.agg(_regular_mapper_counts()).scalar()
    )
    return with_counts.select(*mappers.columns, "counts.*")


def build_report_lines(
    edits: DataFrame, min_days: int, start: date, end: date
) -> DataFrame:
    """Format period metrics alongside all-time metrics as numbered lines of ``text``."""
    all_time_counts = edits.agg(
        F.struct(distinct_mapper_count(), distinct_chapter_name_count())
    )
    regular_counts = _get_regular_mappers(edits, min_days, start, end).agg(
        _regular_mapper_counts()
    )
    metrics = summarise_period(edits, start, end).withColumns(
        {"ever": all_time_counts.scalar(), "regulars": regular_counts.scalar()}
    )

    def format_line(template: str, *columns: str) -> Column:
        return F.format_string(
            template, *(F.format_number(column, 0) for column in columns)
        )

    lines = F.array(
        format_line(f"From {start} through {end - timedelta(1)}"),
        format_line("Mappers: %s of %s ever", "mappers", "ever.mappers"),
        format_line("Chapters: %s of %s ever", "chapters", "ever.chapters"),
        format_line("First-time mappers: %s", "new_mappers"),
        format_line(
            f"Mappers with {min_days} days or more: %s of %s",
            "regulars.contributors_in_slice",
            "regulars.contributors",
        ),
        *(
            format_line(
                f"{name.title()}: %s new, %s edited", f"new_{name}", f"edited_{name}"
            )
            for name in (*CLASSES, "other")
        ),
    )
    return metrics.select(F.posexplode(lines)).selectExpr(
        "pos + 1 AS line", "col AS text"
    )
