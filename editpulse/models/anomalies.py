"""Anomaly detection for member changesets that do not look like manual mapping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.joins import lookup_join
from editpulse.plans.changesets import filter_by_members, in_programme
from editpulse.storage.scratch import materialize

# SQL predicate for each action a changeset can perform on an element.
ACTIONS = {
    "created": "element_version = 1",
    "retagged": "element_version > 1 AND visible AND size(tags) > 0",
    "deleted": "NOT visible",
}

# Signals for each anomaly type. Bulk edits are often split over several uploads, so the account's
# hourly totals count too. num_changes is the fallback where history is missing. Round-the-clock
# activity suggests a bot, so daily uploads are weighted up when they cover more than 12 hours.
SIGNALS = {
    "creating": "if(elements > 0, sqrt(created * created_that_hour), num_changes)",
    "retagging": "if(retagged > 0.7 * elements, retagged_that_hour, 0)",
    "deleting": "if(deleted > 0.7 * elements, deleted_that_hour, deleted)",
    "pace": "uploads_that_day * greatest(hours_that_day / 12, 1)",
}
REASONS = {
    "bulk_import": ["creating"],
    "bot": ["retagging", "pace"],
    "mass_deletion": ["deleting"],
}

# The third quartile of a normal distribution lies this many standard deviations above its median.
_THIRD_QUARTILE_Z = 0.6745

# Most changesets delete nothing. Without a minimum spread, a single deletion would be an outlier.
_MIN_SPREAD = 0.9


def build_activity_features(changesets: DataFrame, history: DataFrame) -> DataFrame:
    """Compute action counts per changeset, plus the account's hourly and daily activity."""
    count_exprs = (
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in ACTIONS.items()
    )
    action_counts = history.groupBy(F.expr("changeset AS id")).agg(
        F.expr("count(*) AS elements"), *count_exprs
    )
    with_day_hour = changesets.selectExpr(
        "id",
        "uid",
        "created_at",
        "num_changes",
        "date(created_at) day",
        "hour(created_at) hour",
    )
    uploads = materialize(
        with_day_hour.join(action_counts, "id", "left").fillna(
            0, ["elements", *ACTIONS]
        )
    )
    hourly_totals = uploads.groupBy("uid", "day", "hour").agg(
        F.count("*").alias("uploads_that_hour"),
        *(F.sum(name).alias(f"{name}_that_hour") for name in ACTIONS),
    )
    daily_window = Window.partitionBy("uid", "day")
    activity = hourly_totals.withColumn(
        "uploads_that_day", F.sum("uploads_that_hour").over(daily_window)
    )
    activity = materialize(
        activity.withColumn("hours_that_day", F.count("*").over(daily_window))
    )
    features = lookup_join(
        uploads, activity, ["uid", "day", "hour"], spread_by=["id"], null_safe=True
    )
    return features.drop("day", "hour")


def build_member_activity_features(
    changesets: DataFrame, history: DataFrame, members: DataFrame
) -> DataFrame:
    return build_activity_features(
        filter_by_members(changesets.filter(in_programme()), members), history
    )


def _compute_robust_stats(df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the median and a robust standard deviation estimate for each column.

    Both are derived from quantiles, so they are insensitive to the outliers being detected.
    """
    quantile_exprs = (
        F.percentile_approx(name, [0.5, 0.75], 1000) for name in df.columns
    )
    stats = {}
    for name, quantiles in zip(df.columns, df.agg(*quantile_exprs).first()):
        median, q3 = quantiles or (0.0, 0.0)
        stats[name] = median, max((q3 - median) / _THIRD_QUARTILE_Z, _MIN_SPREAD)
    return stats


def score(features: DataFrame, threshold: float) -> DataFrame:
    """Add per-reason scores, their maximum ``score``, and its ``reason`` if it meets ``threshold``.

    Scores are robust z-scores of the log-transformed signals. Accounts are weighted equally in the
    pace baseline, which a bot would otherwise dominate. The creation baseline only includes
    changesets that create something.
    """
    features = materialize(features)
    log_signals = {name: F.log1p(F.expr(signal)) for name, signal in SIGNALS.items()}
    signals = features.select(
        "uid", *(value.alias(name) for name, value in log_signals.items())
    )
    account_pace = signals.groupBy("uid").agg(F.avg("pace").alias("pace")).drop("uid")
    edit_signals = signals.selectExpr(
        "nullif(creating, 0) AS creating", "retagging", "deleting"
    )
    baselines = _compute_robust_stats(edit_signals) | _compute_robust_stats(
        account_pace
    )
    z_scores = {
        name: (log_signals[name] - median) / spread
        for name, (median, spread) in baselines.items()
    }
    scores = {
        f"{reason}_score": F.greatest(
            *(z_scores[name] for name in signal_names), F.lit(0.0)
        )
        for reason, signal_names in REASONS.items()
    }

    top_reason = F.coalesce(
        *(F.when(F.expr(f"{name}_score = score"), name) for name in REASONS)
    )
    is_anomaly = F.col("score") >= threshold
    return (
        features.withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .withColumns({"unusual": is_anomaly, "reason": F.when(is_anomaly, top_reason)})
    )
