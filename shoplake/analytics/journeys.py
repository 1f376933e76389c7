"""User journey reports: landing pages, funnels, click bursts and attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import MINUTE, floor_time, micros_between
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.joins import skew_lookup_join
from shoplake.operators.ordered import asof_join, with_running_aggregate
from shoplake.operators.sessions import (
    CLICK_ORDER,
    merge_partial_sessions,
    assign_session_numbers,
    aggregate_partial_sessions,
)
from shoplake.schemas import ADD_TO_CART, CHECKOUT, CLICK_COLUMNS, VIEW
from shoplake.workspace import materialize

ATTRIBUTION_WINDOW = timedelta(hours=168)


def summarize_landing_pages(clicks: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, checkout sessions, clicks and mean session duration by landing page."""
    partial_sessions = aggregate_partial_sessions(
        clicks,
        F.count("*").alias("clicks"),
        F.bool_or(F.col("action") == CHECKOUT).alias("checked_out"),
        F.min(F.struct(*CLICK_ORDER, "url")).alias("entry"),
    )
    sessions = merge_partial_sessions(
        assign_session_numbers(partial_sessions),
        F.sum("clicks").alias("clicks"),
        F.bool_or("checked_out").alias("checked_out"),
        F.min("entry")["url"].alias("landing_url"),
    )
    return sessions.groupBy("landing_url").agg(
        F.count("*").alias("session_count"),
        F.count_if(F.col("clicks") == 1).alias("bounce_count"),
        F.count_if("checked_out").alias("checkout_sessions"),
        F.sum("clicks").alias("event_count"),
        (F.avg(micros_between("session_start", "session_end")) / 1e6).alias(
            "mean_seconds"
        ),
    )


def compute_daily_funnel(clicks: DataFrame) -> DataFrame:
    """Count daily users at each funnel step: view, add to cart and checkout, in strict time order.

    A user completes the funnel if any cart addition falls between their first view and their last checkout,
    which avoids sorting each user's clicks.
    """
    event_time = F.col("event_timestamp")
    user_day_keys = ["event_date", "userid"]
    events = filter_not_null(clicks, "userid", "event_timestamp").withColumn(
        "event_date", F.to_date(event_time)
    )

    def get_action_time(action: str) -> Column:
        return F.when(F.col("action") == action, event_time)

    user_days = events.groupBy(*user_day_keys).agg(
        F.min(get_action_time(VIEW)).alias("first_view"),
        F.max(get_action_time(ADD_TO_CART)).alias("last_cart"),
        F.max(get_action_time(CHECKOUT)).alias("last_checkout"),
    )
    user_days = materialize(user_days, "user-days")
    upper_funnel = user_days.groupBy("event_date").agg(
        F.count("*").alias("active_users"),
        F.count("first_view").alias("viewed_users"),
        F.count_if(F.col("last_cart") > F.col("first_view")).alias("carted_users"),
    )
    conversions = (
        events.filter(F.col("action") == ADD_TO_CART)
        .join(user_days.filter("last_checkout > first_view"), user_day_keys)
        .filter(
            (event_time > F.col("first_view")) & (event_time < F.col("last_checkout"))
        )
        .groupBy("event_date")
        .agg(F.count_distinct("userid").alias("checkout_users"))
    )
    return upper_funnel.join(conversions, "event_date", "left").fillna(0)


def detect_click_bursts(
    clicks: DataFrame, threshold: int = 30, window: timedelta = MINUTE
) -> DataFrame:
    """Find users with at least `threshold` distinct events in a sliding `window`, with peak and burst event counts.

    A sliding window overlaps at most two tumbling windows of the same length, so only users who reach half the
    threshold in one tumbling window are candidates. Each of their events contributes +1 at its timestamp and -1
    one `window` later; the running sum is the sliding window count.
    """
    event_time = F.col("event_timestamp")
    valid_clicks = filter_not_null(clicks, "userid", "event_timestamp").select(
        *CLICK_COLUMNS
    )
    candidate_windows = (
        valid_clicks.groupBy("userid", floor_time(event_time, window))
        .count()
        .filter(2 * F.col("count") >= threshold)
    )
    candidate_users = materialize(
        candidate_windows.select("userid").distinct(), "suspects"
    )
    events = skew_lookup_join(
        valid_clicks, candidate_users, ["userid"], "left_semi"
    ).distinct()

    deltas = events.select(
        "userid",
        F.stack(F.lit(2), event_time, F.lit(1), event_time + window, F.lit(-1)).alias(
            "at", "change"
        ),
    )
    net_deltas = deltas.groupBy("userid", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("events")
    )
    sliding_counts = with_running_aggregate(
        materialize(net_deltas, "instants"), ["userid"], ["at"], F.sum, "change", "size"
    )
    per_user = (
        sliding_counts.filter("events > 0")
        .groupBy("userid")
        .agg(
            F.max("size").alias("peak_events"),
            F.min_by("at", F.struct(-F.col("size"), "at")).alias("peak_at"),
            F.sum("events").alias("event_count"),
            F.sum(F.when(F.col("size") >= threshold, F.col("events"))).alias(
                "fast_events"
            ),
        )
    )
    return per_user.filter(F.col("peak_events") >= threshold)


def attribute_checkouts(
    clicks: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each checkout to the user's last promotion page visit within `lookback`, if any (last touch)."""
    valid_clicks = filter_not_null(clicks, "userid", "event_timestamp")
    checkouts = valid_clicks.filter(F.col("action") == CHECKOUT).select(
        "userid", *CLICK_ORDER
    )
    promo_clicks = valid_clicks.filter(F.col("url").contains("promo/")).select(
        "userid", *CLICK_ORDER, "url"
    )
    return asof_join(
        checkouts, promo_clicks, "userid", *CLICK_ORDER, "before", lookback
    ).select(
        "record_id",
        "userid",
        F.col("event_timestamp").alias("checkout_at"),
        F.col("nearest.url").alias("promo_url"),
        F.col("nearest.event_timestamp").alias("promo_at"),
    )
