"""Streaming jobs that merge each micro-batch into the running totals in their target table.

These jobs accept arbitrarily late data, so Spark's state store could never evict anything. The target table holds
the state instead: each micro-batch is aggregated, which collapses hot keys, and merged with the existing rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.operators.cleaning import drop_incomplete, filter_not_null
from shoplake.operators.clicks import parse_clicks
from shoplake.operators.joins import skew_lookup_join
from shoplake.operators.windows import aggregate_by_window
from shoplake.schemas import (
    ADD_TO_CART,
    CHECKOUT,
    ORDER_COLUMNS,
    Partitioning,
    TableSpec,
    to_ddl,
)
from shoplake.sinks.base import Refresh
from shoplake.sinks.files import FileTable
from shoplake.streaming.feeds import Feed, Schedule, start_feed

ACTIVITY_COUNTS = {
    "event_count": "bigint",
    "cart_count": "bigint",
    "checkout_count": "bigint",
}

COUNTRY_ACTIONS = TableSpec(
    "country_actions",
    {"window_start": "timestamp", "country": "string", **ACTIVITY_COUNTS},
    key=("window_start", "country"),
    partitioning=Partitioning.by_hour("window_start"),
)
KNOWN_ORDERS = TableSpec(
    "known_orders",
    {
        "order_id": "string",
        "user_id": "string",
        "product_id": "string",
        "quantity": "int",
        "total_amount": "double",
        "first_seen": "date",
        "last_seen": "date",
        "days_seen": "int",
        "dates": "array<date>",
    },
    key=("order_id",),
)


def count_activity() -> list[Column]:
    """Return aggregate expressions that compute `ACTIVITY_COUNTS` from clicks."""
    return [
        F.count("*").alias("event_count"),
        F.count_if(F.col("action") == ADD_TO_CART).alias("cart_count"),
        F.count_if(F.col("action") == CHECKOUT).alias("checkout_count"),
    ]


def sum_activity() -> list[Column]:
    """Return aggregate expressions that sum existing `ACTIVITY_COUNTS` columns."""
    return [F.sum(name).alias(name) for name in ACTIVITY_COUNTS]


def start_country_actions(
    messages: DataFrame,
    load_current_users: Callable[[], DataFrame],
    table: FileTable,
    schedule: Schedule,
) -> Feed:
    """Start the feed that maintains `COUNTRY_ACTIONS`. Messages with no known country are grouped under null.

    `load_current_users` is called for every micro-batch, so a new user snapshot takes effect without a restart.
    Clicks are aggregated per user before the lookup, so a hot key contributes only one row per minute to the join.
    """

    def write_batch(batch_df: DataFrame, refresh: Refresh) -> None:
        activity = refresh.store(
            aggregate_by_window(batch_df, ["userid"], count_activity()), "activity"
        )
        users = load_current_users().withColumnRenamed("user_id", "userid")
        active_users = skew_lookup_join(
            users, activity.select("userid").distinct(), ["userid"], "left_semi"
        )
        countries = active_users.groupBy("userid").agg(
            F.min("country").alias("country")
        )
        new_counts = table.spec.project(
            skew_lookup_join(activity, countries, ["userid"], "left")
        )

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_counts)
                .groupBy(*table.spec.key)
                .agg(*sum_activity())
            )

        table.rewrite(table.partitions_of(activity), merge_counts, refresh)

    clicks = filter_not_null(parse_clicks(messages), "event_timestamp").select(
        "event_timestamp", "userid", "action"
    )
    return start_feed(table.spec.name, clicks, write_batch, schedule)


def read_order_stream(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream order files as they land in `<folder>/snapshot_date=YYYY-MM-DD/`."""
    columns = {**ORDER_COLUMNS, "snapshot_date": "date"}
    return spark.readStream.schema(to_ddl(columns)).load(
        storage.escape_glob(folder), file_format
    )


def start_order_arrivals(
    orders: DataFrame, table: FileTable, schedule: Schedule
) -> Feed:
    """Start the feed that maintains `KNOWN_ORDERS`, the latest complete version of every order seen so far.

    Each order tracks its snapshot dates, so files may arrive out of order, in parts or more than once. A daily
    snapshot contains nearly every order, so it is merged with the whole table in a single aggregation.
    """

    def write_batch(batch_df: DataFrame, refresh: Refresh) -> None:
        versions = batch_df.withColumns(
            {"last_seen": F.col("snapshot_date"), "dates": F.array("snapshot_date")}
        )
        table.rewrite(
            None,
            lambda existing_df: _get_latest_versions(
                versions.unionByName(existing_df, True)
            ),
            refresh,
        )

    return start_feed(table.spec.name, drop_incomplete(orders), write_batch, schedule)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("last_seen", "total_amount", "quantity", "user_id", "product_id")
    )
    dates = F.sort_array(F.array_distinct(F.flatten(F.collect_set("dates"))))
    return (
        versions.groupBy("order_id")
        .agg(latest.alias("latest"), dates.alias("dates"))
        .select("order_id", "latest.*", "dates")
        .withColumns({"first_seen": F.array_min("dates"), "days_seen": F.size("dates")})
    )
