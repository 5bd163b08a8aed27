"""Member engagement and share of activity in the wider mapping community.

These datasets are built from changesets because snapshots omit non-members and inactive members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns
from editpulse.operators.nearby import join_within_distance
from editpulse.operators.windows import top_n_per_group
from editpulse.plans.changesets import get_changeset_centres, with_membership
from editpulse.plans.edits import build_country_index


def share_by_country(
    changesets: DataFrame, members: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute overall totals, member totals and member share of changes per country and year."""
    per_account = (
        build_country_index(countries)
        .join(get_changeset_centres(changesets))
        .groupBy("edit_a3", F.year("edit_day").alias("year"), "uid")
        .agg(F.count("*").alias("changesets"), F.sum("num_changes").alias("changes"))
    )
    return (
        with_membership(per_account, members, spread_by=["edit_a3", "year"])
        .groupBy("edit_a3", "year")
        .agg(
            F.count("uid").alias("accounts"),
            *sum_columns("changesets", "changes"),
            F.count_if("is_member").alias("members"),
            F.expr("sum(if(is_member, changesets, 0)) AS member_changesets"),
            F.expr("sum(if(is_member, changes, 0)) AS member_changes"),
        )
        .withColumn("member_share", F.try_divide("member_changes", "changes"))
    )


def get_campus_locations(members: DataFrame) -> DataFrame:
    """Return the most common campus location among each chapter's members."""
    coord_cols = ["site_lon", "site_lat"]
    sites = (
        members.select("uid", "chapter_id", "chapter_lon", "chapter_lat")
        .dropna()
        .distinct()
    )
    counts = (
        sites.toDF("uid", "chapter_id", *coord_cols)
        .groupBy("chapter_id", *coord_cols)
        .count()
    )
    top_sites = top_n_per_group(
        counts, ["chapter_id"], [F.desc("count"), *coord_cols], 1
    )
    return top_sites.select("chapter_id", *coord_cols)


def campus_surroundings(
    changesets: DataFrame, members: DataFrame, radius_km: float
) -> DataFrame:
    """Count changesets near each campus by its own members, other members and non-members."""
    nearby = join_within_distance(
        get_changeset_centres(changesets), get_campus_locations(members), radius_km
    )
    per_account = nearby.groupBy("chapter_id", "uid").agg(
        F.count("*").alias("changesets")
    )
    chapter_members = members.selectExpr(
        "chapter_id", "uid", "true AS is_own"
    ).distinct()
    return (
        with_membership(per_account, members, spread_by=["chapter_id"])
        .join(chapter_members, ["chapter_id", "uid"], "left")
        .groupBy("chapter_id")
        .agg(
            *sum_columns("changesets"),
            F.expr("sum(if(is_own, changesets, 0)) AS by_own_members"),
            F.expr(
                "sum(if(is_member AND is_own IS NULL, changesets, 0)) AS by_other_members"
            ),
            F.expr("sum(if(is_member, 0, changesets)) AS by_outsiders"),
            F.expr("count(uid) FILTER (WHERE NOT is_member) AS outside_accounts"),
        )
    )


def compute_engagement(
    changesets: DataFrame, members: DataFrame, recent_days: int
) -> DataFrame:
    """Count each chapter's active, lapsed and never-mapped members by their last upload date.

    The ``recent_days`` window ends on the date of the latest changeset from any account.
    """
    last_day = F.to_date(F.max("created_at"))
    accounts = changesets.groupBy("uid").agg(last_day.alias("last_day"))
    idle_days = F.datediff(accounts.agg(F.max("last_day")).scalar(), "last_day")
    return (
        members.select("uid", "chapter_id")
        .distinct()
        .join(accounts.withColumn("idle_days", idle_days), "uid", "left")
        .groupBy("chapter_id")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("idle_days") < recent_days).alias("active"),
            F.count_if(F.col("idle_days") >= recent_days).alias("lapsed"),
            F.count_if(F.col("idle_days").isNull()).alias("never_mapped"),
            F.max("last_day").alias("last_day"),
        )
    )
