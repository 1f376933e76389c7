"""Sessionization and page transitions. A session is a user's clicks in time order, with no gap over 30 minutes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.times import floor_time, to_micros, micros_between
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.ordered import with_lead

SESSION_GAP = timedelta(minutes=30)
CLICK_ORDER = ("event_timestamp", "record_id")


def session_time_bucket() -> Column:
    """Return a click's 30-minute bucket. No gap within a bucket is long enough to end a session."""
    return floor_time("event_timestamp", SESSION_GAP)


def aggregate_partial_sessions(clicks: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate clicks by user and time bucket into partial sessions: `session_start`, `session_end` and `measures`.

    This plain aggregation yields at most 48 rows per user and day regardless of click volume, and only those
    rows are then shuffled by user. A measure on strings or structs makes each task sort its own input.
    """
    bounds = [
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
    ]
    by_bucket = filter_not_null(clicks, "userid", "event_timestamp").groupBy(
        "userid", session_time_bucket().alias("slot")
    )
    return by_bucket.agg(*bounds, *measures)


def assign_session_numbers(partial_sessions: DataFrame) -> DataFrame:
    """Add `session_no`, shared by a user's partial sessions that belong to the same session. They may overlap."""
    user_window = Window.partitionBy("userid").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(max_previous_end, "session_start") > to_micros(
        SESSION_GAP
    )
    return (
        partial_sessions.withColumn("_follows_gap", is_new_session)
        .withColumn("session_no", F.count_if("_follows_gap").over(user_window))
        .drop("_follows_gap")
    )


def merge_partial_sessions(partial_sessions: DataFrame, *measures: Column) -> DataFrame:
    """Merge numbered partial sessions into one row per session, with its start, end and `measures`."""
    bounds = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    return (
        partial_sessions.groupBy("userid", "session_no")
        .agg(*bounds, *measures)
        .drop("session_no")
    )


def with_next_click(clicks: DataFrame, *columns: str) -> DataFrame:
    """Return clicks that have a user, url and timestamp, with `next_<column>` from the next click in the session."""
    valid_clicks = filter_not_null(clicks, "userid", "url", "event_timestamp").select(
        "userid", *CLICK_ORDER, *columns
    )
    paired = with_lead(
        valid_clicks, ["userid"], CLICK_ORDER, ["event_timestamp", *columns]
    )
    same_session = micros_between(
        "event_timestamp", "next_event_timestamp"
    ) <= to_micros(SESSION_GAP)
    next_columns = [
        F.when(same_session, F.col(f"next_{name}")).alias(f"next_{name}")
        for name in columns
    ]
    return paired.select("userid", *columns, *next_columns)


def get_page_transitions(clicks: DataFrame) -> DataFrame:
    """Return one (userid, from_url, to_url) row per transition to a different page within a session."""
    transitions = with_next_click(clicks, "url").filter("url <> next_url")
    return transitions.select(
        "userid", F.col("url").alias("from_url"), F.col("next_url").alias("to_url")
    )
