"""Reports that combine clicks and orders. Both sides are aggregated by key before any join."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.sales import aggregate_sales, sales_rollup_exprs
from shoplake.functions.urls import product_of_page
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.joins import skew_lookup_join
from shoplake.schemas import ADD_TO_CART, CHECKOUT, VIEW


def product_conversion(
    products: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute views, cart additions, viewers, buyers and viewer-to-buyer conversion for each catalogue product."""
    browse_events = clicks.filter(F.col("action").isin(VIEW, ADD_TO_CART))
    interactions = browse_events.select(
        product_of_page(F.col("url")).alias("product_id"), "userid", "action"
    ).union(orders.select("product_id", "user_id", F.lit("order")))
    per_user = (
        filter_not_null(interactions, "product_id")
        .groupBy("product_id", "userid")
        .agg(
            F.count_if(F.col("action") == VIEW).alias("views"),
            F.count_if(F.col("action") == ADD_TO_CART).alias("carts"),
            F.count_if(F.col("action") == "order").alias("orders"),
        )
    )
    is_viewer, is_buyer = (
        F.isnotnull("userid") & (F.col(name) > 0) for name in ("views", "orders")
    )
    per_product = per_user.groupBy("product_id").agg(
        F.sum("views").alias("view_count"),
        F.sum("carts").alias("cart_count"),
        F.count_if(is_viewer).alias("viewer_count"),
        F.count_if(is_buyer).alias("buyer_count"),
        F.count_if(is_viewer & is_buyer).alias("converted_count"),
    )
    product_ids = (
        filter_not_null(products, "product_id").select("product_id").distinct()
    )
    product_metrics = product_ids.join(per_product, "product_id", "left").fillna(0)
    return product_metrics.withColumn(
        "conversion_rate", F.try_divide("converted_count", "viewer_count")
    )


def build_customer_profiles(
    users: DataFrame, fact: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Build one profile per user with order count, revenue, top category, click count, active days and last click."""
    top_category = F.min_by(
        "category", F.struct(-F.col("order_count"), "category")
    ).alias("top_category")
    order_metrics = (
        aggregate_sales(fact, "user_id", "category")
        .groupBy("user_id")
        .agg(*sales_rollup_exprs(), top_category)
    )
    valid_clicks = filter_not_null(clicks, "userid", "event_timestamp")
    click_metrics = (
        valid_clicks.groupBy(
            F.col("userid").alias("user_id"), F.to_date("event_timestamp")
        )
        .agg(F.count("*").alias("clicks"), F.max("event_timestamp").alias("last_click"))
        .groupBy("user_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.count("*").alias("active_days"),
            F.max("last_click").alias("last_click"),
        )
    )
    user_ids = filter_not_null(users, "user_id").select("user_id").distinct()
    return (
        user_ids.join(order_metrics, "user_id", "left")
        .join(click_metrics, "user_id", "left")
        .fillna(0)
    )


def find_unreconciled_checkouts(
    clicks: DataFrame, order_snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Find users whose checkout count between two snapshots differs from their new order count in the later one.

    `snapshot_dates` lists all order snapshot dates in ascending order. Each date after the first ends a period.
    """
    date_array = F.lit(list(snapshot_dates)).cast("array<date>")
    first_date = F.array_min(date_array)
    event_date = F.to_date("event_timestamp")
    period_end = F.array_min(
        F.filter(date_array, lambda snapshot_date: snapshot_date >= event_date)
    )
    checkouts = (
        filter_not_null(clicks, "userid")
        .filter(
            (F.col("action") == CHECKOUT)
            & (event_date > first_date)
            & (event_date <= F.array_max(date_array))
        )
        .select(F.col("userid").alias("user_id"), "eventid", "event_timestamp")
        .distinct()
        .groupBy(period_end.alias("snapshot_date"), "user_id")
        .agg(F.count("*").alias("checkout_count"))
    )
    first_seen = F.min("snapshot_date").alias("snapshot_date")
    buyer_orders = (
        filter_not_null(order_snapshots, "order_id", "user_id")
        .groupBy("order_id", "user_id")
        .agg(first_seen)
    )
    order_arrivals = (
        order_snapshots.groupBy("order_id")
        .agg(first_seen)
        .filter(F.col("snapshot_date") > first_date)
    )
    new_orders = (
        skew_lookup_join(buyer_orders, order_arrivals, ["order_id", "snapshot_date"])
        .groupBy("snapshot_date", "user_id")
        .agg(F.count("*").alias("order_count"))
    )
    joined_counts = checkouts.join(
        new_orders, ["snapshot_date", "user_id"], "full"
    ).fillna(0)
    return joined_counts.filter("checkout_count <> order_count")
