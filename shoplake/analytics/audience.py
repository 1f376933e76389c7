"""Audience reports: active users, unique visitors and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.sketches import (
    LOG2_SLOTS,
    estimate_distinct_count,
    hll_sketch,
    theta_sketch,
)
from shoplake.functions.times import week_start
from shoplake.operators.cleaning import filter_not_null
from shoplake.schemas import Partitioning, TableSpec

ROLLING_WINDOW_DAYS = {"daily_users": 1, "users_7d": 7, "users_28d": 28}

PAGE_VISITOR_SKETCHES = TableSpec(
    "page_visitor_sketches",
    {
        "event_date": "date",
        "url": "string",
        "view_count": "bigint",
        "visitors": "binary",
    },
    key=("event_date", "url"),
    partitioning=Partitioning.by_column("event_date"),
)
AUDIENCE_SKETCHES = TableSpec(
    "audience_sketches",
    {"archive_date": "date", "audience": "binary"},
    key=("archive_date",),
)


def weekly_retention(clicks: DataFrame) -> DataFrame:
    """Compute retention by week offset, with users assigned to cohorts by their first active week.

    Both windows have at most one row per calendar week in each partition.
    """
    user_weeks = filter_not_null(clicks, "userid", "event_timestamp").select(
        "userid", week_start("event_timestamp").alias("week")
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        user_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .select("cohort_week", "week_offset", "cohort_size", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def count_rolling_active_users(clicks: DataFrame) -> DataFrame:
    """Count exact daily, trailing 7-day and trailing 28-day active users, plus new users, for each day with clicks.

    Each active day covers the interval until the user's next one, so a user is counted at most once per date.
    This allows pre-aggregating by day and gap length, then exploding only the aggregates across the windows.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    user_days = filter_not_null(clicks, "userid", "event_timestamp").select(
        "userid", F.to_date("event_timestamp").alias("day")
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    gaps = user_days.distinct().withColumns(
        {
            "gap": F.least(
                F.datediff(F.lead("day").over(user_window), "day"),
                F.lit(max_window_days),
            ),
            "is_first": F.lag("day").over(user_window).isNull(),
        }
    )
    gap_counts = gaps.groupBy("day", "gap").agg(
        F.count("*").alias("users"), F.count_if("is_first").alias("first_timers")
    )
    age = F.col("age")
    window_aggs = [
        F.sum(F.when(age < days, F.col("users"))).alias(name)
        for name, days in ROLLING_WINDOW_DAYS.items()
    ]
    return (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            *window_aggs,
            F.sum(F.when(age == 0, F.col("first_timers"))).alias("new_users")
        )
        .filter("daily_users IS NOT NULL")
    )


def build_page_visitor_sketches(clicks: DataFrame) -> DataFrame:
    """Build the `PAGE_VISITOR_SKETCHES` rows: a view count and an HLL sketch of visitors per day and page."""
    return (
        filter_not_null(clicks, "userid", "url", "event_timestamp")
        .groupBy(F.to_date("event_timestamp").alias("event_date"), "url")
        .agg(F.count("*").alias("view_count"), hll_sketch("userid").alias("visitors"))
    )


def estimate_page_visitors(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into exact views and estimated visitors per page at day, week and all-time grain."""
    daily = sketches.select(
        F.lit("day"),
        "event_date",
        "url",
        "view_count",
        estimate_distinct_count("visitors"),
    )
    periods = F.stack(
        F.lit(2),
        F.lit("week"),
        week_start("event_date"),
        F.lit("all"),
        F.lit(None).cast("date"),
    )
    rollups = (
        sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start", "url")
        .agg(
            F.sum("view_count").alias("view_count"),
            estimate_distinct_count(F.hll_union_agg("visitors")).alias(
                "visitor_estimate"
            ),
        )
    )
    return rollups.union(daily)


def build_audience_sketches(clicks: DataFrame) -> DataFrame:
    """Build the `AUDIENCE_SKETCHES` rows: one theta sketch of users per archive date."""
    clicks_by_date = filter_not_null(clicks, "userid").groupBy(
        F.to_date("archived_at").alias("archive_date")
    )
    return clicks_by_date.agg(theta_sketch("userid").alias("audience"))


def estimate_audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of dates from the daily sketches.

    Each date is equi-joined to the later calendar dates, so the cost depends only on the number of days.
    """
    last_date = sketches.agg(F.max("archive_date")).scalar()
    date_pairs = (
        sketches.toDF("first_date", "first")
        .withColumn("last_date", last_date)
        .withColumn("second_date", F.explode(F.sequence("first_date", "last_date")))
        .filter("first_date < second_date")
        .join(sketches.toDF("second_date", "second"), "second_date")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("first", "second", LOG2_SLOTS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    return date_pairs.select(
        "first_date",
        "second_date",
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )
