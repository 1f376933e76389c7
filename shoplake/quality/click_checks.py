"""Data-quality checks on the clickstream: schema drift, late events and redeliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json_text import is_json, json_type, parse_json_map
from shoplake.functions.times import HOUR, MINUTE, floor_time, to_micros, micros_between
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.ordered import with_running_aggregate
from shoplake.schemas import CLICK_COLUMNS, CLICK_FIELDS
from shoplake.workspace import materialize

CANDIDATE_LIMITS_IN_MINUTES = (1, 5, 15, 60, 1440)


def profile_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Return the message count and first-seen time per arrival hour, top-level field name and JSON type."""
    payload = F.col("payload").cast("string")
    json_fields = parse_json_map(F.when(is_json(payload), payload))
    return (
        messages_df.select(
            "received_at", F.explode(json_fields).alias("field_name", "value")
        )
        .withColumn("json_type", json_type(F.col("value")))
        .groupBy(
            floor_time("received_at", HOUR).alias("received_hour"),
            "field_name",
            "json_type",
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_received"),
        )
        .withColumn("is_declared", F.col("field_name").isin(*CLICK_FIELDS))
    )


def profile_lateness(
    clicks_df: DataFrame, delays_minutes: Sequence[int] = CANDIDATE_LIMITS_IN_MINUTES
) -> DataFrame:
    """Count the clicks that a stream would drop as late, per archive date and watermark delay in minutes.

    A click's watermark is the maximum event time among clicks archived strictly earlier, excluding future-dated
    events, minus the delay. The click is dropped if its one-minute window ends at or before that watermark.
    """
    event_time = F.col("event_timestamp")
    arrivals_df = (
        filter_not_null(clicks_df, "event_timestamp")
        .groupBy("archived_at", floor_time(event_time, MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("clicks"),
            F.max(F.when(event_time <= F.col("archived_at"), event_time)).alias(
                "newest"
            ),
        )
    )
    # Clicks with the same archive time are ordered by ascending minute. Their contribution to the running maximum
    # is therefore always before the end of the current window, so they cannot make each other late.
    running_max_df = with_running_aggregate(
        materialize(arrivals_df, "arrivals"),
        [],
        ["archived_at", "minute"],
        F.max,
        "newest",
        "clock",
    )
    lateness_micros = micros_between("minute", "clock") - to_micros(MINUTE)
    metrics_per_delay = [
        F.struct(
            F.lit(delay).alias("limit_minutes"),
            F.sum("clicks").alias("event_count"),
            F.sum(
                F.when(
                    lateness_micros >= delay * to_micros(MINUTE), F.col("clicks")
                ).otherwise(0)
            ).alias("lost_count"),
        )
        for delay in delays_minutes
    ]
    return running_max_df.groupBy(F.to_date("archived_at").alias("archive_date")).agg(
        F.inline(F.array(*metrics_per_delay))
    )


def profile_redeliveries(clicks_df: DataFrame) -> DataFrame:
    """Report distinct events, redelivered events, duplicates and the maximum delay per date of first delivery.

    Duplicates inflate the page-view counts. The delay is how long a job must retain state to deduplicate them.
    """
    events_df = clicks_df.groupBy(*CLICK_COLUMNS).agg(
        (F.count("*") - 1).alias("copies"),
        F.min("archived_at").alias("first"),
        F.max("archived_at").alias("last"),
    )
    return events_df.groupBy(F.to_date("first").alias("archive_date")).agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("copies") > 0).alias("redelivered_events"),
        F.sum("copies").alias("surplus_copies"),
        (F.max(micros_between("first", "last")) / 1e6).alias("longest_delay_seconds"),
    )
