"""Forecasts a week of hourly views, cart additions and checkouts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.times import HOUR, day_start, floor_time
from shoplake.models.training import HOLDOUT_DAYS
from shoplake.schemas import ACTIONS

# Half-life of the exponential decay applied to older days.
HALF_LIFE_DAYS = 28

# A count that is above or below its baseline by this factor gets an outlier weight of 0.5.
OUTLIER_RATIO = 5

# Pseudo-count, in days, that smooths each weekday's volume towards the overall daily average.
AVERAGE_DAY_WEIGHT = 0.01


def hourly_forecast(
    clicks: DataFrame, cutoff: date | None, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return the `forecast` and `actual_count` for each action and hour of the week starting at `cutoff`.

    The forecast is the weekday's expected volume times the hour's and the action's shares of traffic. This pooling
    avoids overfitting rare actions. All events before the cutoff are used, with recent ones weighted more heavily.
    Two kinds of outlier are downweighted by their deviation from the baseline: hourly spikes (e.g. from bots) and
    nearly empty days (e.g. from clock errors). A weekday with no history falls back to the daily average.

    Clicks are aggregated by hour first, so later steps scale with the date range rather than the click volume.
    """
    start = day_start(cutoff)
    day = F.to_date("hour_start")
    hour = F.hour("hour_start")
    global_window = Window.partitionBy(F.lit(0))

    def sum_over(value: Column, *partition_by: Column | str) -> Column:
        return F.sum(value).over(
            Window.partitionBy(*partition_by) if partition_by else global_window
        )

    def outlier_weight(ratio: Column) -> Column:
        return 1 / (1 + (ratio / OUTLIER_RATIO) ** 4)

    observed = F.when(
        (F.col("hour_start") < start) & (F.col("count") > 0), F.col("count")
    )
    age_days = F.datediff(F.max(F.when(observed > 0, day)).over(global_window), day)
    recency, baseline, adjusted, day_total, weight = map(
        F.col, ("recency", "usual", "past", "of_day", "weight")
    )
    median = F.percentile(observed, 0.5, F.ceil(1e6 * recency) + 1).over(
        Window.partitionBy("action", hour)
    )
    # Split each day's weight across its rows so that sums over rows count each day once.
    day_weight = weight * adjusted / day_total
    daily_average = sum_over(weight * adjusted) / sum_over(day_weight)
    volume, days = (
        F.zeroifnull(sum_over(value, F.weekday(day)))
        for value in (weight * adjusted, day_weight)
    )
    weekday_average = (volume + AVERAGE_DAY_WEIGHT * daily_average) / (
        days + AVERAGE_DAY_WEIGHT
    )
    shares = (
        sum_over(weight * adjusted, hour)
        * sum_over(weight * adjusted, "action")
        / sum_over(weight * adjusted) ** 2
    )
    return (
        _compute_hourly_counts(clicks, start)
        .withColumn(
            "recency", F.pow(0.5, F.greatest(age_days, F.lit(0)) / half_life_days)
        )
        .withColumn("usual", median)
        .withColumn(
            "past",
            baseline + (observed - baseline) * outlier_weight(observed / baseline),
        )
        .withColumn("of_day", sum_over(adjusted, day))
        .withColumn(
            "weight",
            recency
            * outlier_weight(
                sum_over(recency * adjusted * day_total)
                / sum_over(recency * adjusted)
                / day_total
            ),
        )
        .withColumn("forecast", F.coalesce(weekday_average * shares, F.lit(0.0)))
        .filter(F.col("hour_start") >= start)
        .select(
            "action", "hour_start", F.col("count").alias("actual_count"), "forecast"
        )
    )


def _compute_hourly_counts(clicks: DataFrame, start: Column) -> DataFrame:
    """Count clicks per action and hour through the week from `start`, zero-filling missing hours in that week only."""
    event_time = F.col("event_timestamp")
    horizon_hours = 24 * HOLDOUT_DAYS
    events = clicks.filter(
        F.col("action").isin(*ACTIONS) & (event_time < start + horizon_hours * HOUR)
    )
    hours = clicks.sparkSession.range(horizon_hours, numPartitions=1).filter(
        start.isNotNull()
    )
    zeros = hours.select(
        F.explode(F.lit(list(ACTIONS))),
        F.timestamp_add("HOUR", F.col("id"), start),
        F.lit(0),
    )
    rows = events.select(
        "action",
        floor_time(event_time, HOUR).alias("hour_start"),
        F.lit(1).alias("count"),
    ).union(zeros)
    return rows.groupBy("action", "hour_start").agg(F.sum("count").alias("count"))
