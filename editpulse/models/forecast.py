"""Forecast daily active mappers as recent level times weekly seasonality times growth.

Edits are aggregated to one row per day, with ``ahead`` as the offset in days from the forecast
start. The window functions run over those few thousand rows and use only days before the start.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.numbers import clamp
from editpulse.plans.edits import distinct_mapper_count

BASELINE_DAYS = 56

# Half-life of the exponential decay that weights past weeks in the seasonality estimate.
_HALF_LIFE_WEEKS = 52

# Growth compares two periods of whole weeks. Ratios outside these limits are clamped as outliers.
_YEAR_DAYS = 364
_GROWTH_LIMITS = (2 / 3, 3 / 2)


def forecast_daily_mappers(
    edits: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Return actual ``users``, a flat ``baseline`` and a ``forecast`` per day from ``start``."""
    day_offset = F.datediff("edit_day", F.lit(start)).alias("ahead")
    observed = edits.groupBy(day_offset).agg(distinct_mapper_count("users"))
    horizon = edits.sparkSession.range(horizon_days).selectExpr("int(id) AS ahead")
    series = observed.join(horizon, "ahead", "full").fillna({"users": 0})

    level = _sum_past_users(BASELINE_DAYS) / BASELINE_DAYS
    predicted = series.withColumns(
        {
            "baseline": level,
            "forecast": level * _weekday_seasonality() * _growth_factor(),
        }
    )
    return predicted.filter(F.col("ahead").between(0, horizon_days - 1)).select(
        F.date_add(F.lit(start), "ahead").alias("day"), "users", "baseline", "forecast"
    )


def _sum_past_users(max_lag_days: int, min_lag_days: int = 1) -> Column:
    in_range = F.col("ahead").between(-max_lag_days, -min_lag_days)
    return F.sum(F.when(in_range, F.col("users")).otherwise(0)).over(
        Window.partitionBy()
    )


def _weekday_seasonality() -> Column:
    """Return the seasonal factor of the row's weekday, relative to the average day."""
    decayed_sum = F.expr(
        f"sum(if(ahead < 0, users * pow(2, floor(ahead / 7) / {_HALF_LIFE_WEEKS}), 0))"
    )
    weekday_window = Window.partitionBy(F.pmod("ahead", 7))
    share = F.try_divide(
        decayed_sum.over(weekday_window), decayed_sum.over(Window.partitionBy())
    )
    return F.coalesce(7 * share, F.lit(1.0))


def _growth_factor() -> Column:
    """Extrapolate year-over-year growth from the baseline period's midpoint to the row's day."""
    ratio = F.try_divide(
        _sum_past_users(_YEAR_DAYS), _sum_past_users(2 * _YEAR_DAYS, _YEAR_DAYS + 1)
    )
    annual_growth = clamp(F.coalesce(ratio, F.lit(1.0)), *_GROWTH_LIMITS)
    return F.pow(annual_growth, (F.col("ahead") + BASELINE_DAYS / 2) / _YEAR_DAYS)
