"""Daily revenue forecasts using a linear trend and day-of-week seasonality."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    get,
    lit,
    sequence,
    when,
)

from strata.functions.money import to_amount

_DAYS_PER_WEEK = 7


def forecast_revenue(
    sales: DataFrame,
    keys: Sequence[str],
    first_day: date,
    horizon_days: int = 14,
    weeks: int = 52,
) -> DataFrame:
    """Return ``forecast`` and ``daily_trend`` per group for ``horizon_days`` from ``first_day``.

    The model is a least-squares fit over the preceding ``weeks``, with days without sales treated
    as 0. Using whole weeks gives a closed-form solution: the slope depends only on revenue weighted
    by the centered week index, and each intercept on that weekday's revenue. This takes eight sums
    per group, with no need for a solver or for collecting the time series.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks of history")
    history_start = first_day - timedelta(weeks=weeks)
    mean_week = (weeks - 1) / 2
    sum_of_squares = _DAYS_PER_WEEK * sum(
        (week - mean_week) ** 2 for week in range(weeks)
    )

    day_index = datediff("dt", lit(history_start))
    weekday = day_index % _DAYS_PER_WEEK
    centered_week = floor(day_index / _DAYS_PER_WEEK) - mean_week
    weekday_totals = [
        F.sum(when(weekday == n, col("cents")).otherwise(0))
        for n in range(_DAYS_PER_WEEK)
    ]
    fitted = (
        sales.filter((col("dt") >= history_start) & (col("dt") < first_day))
        .groupBy(*keys)
        .agg(
            array(*weekday_totals).alias("by_weekday"),
            (F.sum(col("cents") * centered_week) / sum_of_squares).alias(
                "weekly_trend"
            ),
        )
    )
    forecast_dates = sequence(
        lit(first_day), lit(first_day + timedelta(days=horizon_days - 1))
    )
    weekday_mean = get("by_weekday", weekday) / weeks
    return fitted.withColumn("dt", explode(forecast_dates)).select(
        *keys,
        "dt",
        to_amount(weekday_mean + col("weekly_trend") * centered_week).alias("forecast"),
        to_amount(col("weekly_trend") / _DAYS_PER_WEEK).alias("daily_trend"),
    )
