"""List price history derived from the daily product snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.joins import skew_lookup_join


def get_daily_prices(product_snapshots: DataFrame) -> DataFrame:
    """Deduplicate to at most one row per product and snapshot date, keeping the highest finite price."""
    valid_prices = filter_not_null(product_snapshots, "product_id", "price").filter(
        F.abs("price") < float("inf")
    )
    return valid_prices.groupBy("product_id", "snapshot_date").agg(
        F.max("price").alias("price")
    )


def detect_price_changes(product_snapshots: DataFrame) -> DataFrame:
    """Return each price that differs from the product's previous price, regardless of gaps between snapshots."""
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    lagged_prices = get_daily_prices(product_snapshots).select(
        "product_id",
        "snapshot_date",
        F.lag("snapshot_date").over(product_window).alias("previous_date"),
        F.lag("price").over(product_window).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    return lagged_prices.filter("old_price <> new_price").withColumn(
        "price_ratio", F.try_divide("new_price", "old_price")
    )


def join_prices_as_of_arrival(
    order_snapshots: DataFrame, product_snapshots: DataFrame
) -> DataFrame:
    """Join each order to the list price as of its first snapshot and to the product's latest price.

    Each product's price history is collected into an array with one entry per date, so the join yields one row
    per order.
    """
    first_record = F.min(
        F.struct(F.col("snapshot_date").alias("first_seen"), "product_id")
    ).alias("first")
    order_arrivals = (
        filter_not_null(order_snapshots, "order_id", "product_id")
        .groupBy("order_id")
        .agg(first_record)
    )
    history_agg = F.collect_list(F.struct("snapshot_date", "price")).alias("history")
    price_histories = (
        get_daily_prices(product_snapshots).groupBy("product_id").agg(history_agg)
    )
    asof_entry = F.array_max(
        F.filter("history", lambda entry: entry["snapshot_date"] <= F.col("first_seen"))
    )
    return (
        skew_lookup_join(
            order_arrivals.select("order_id", "first.*"),
            price_histories,
            ["product_id"],
            "left",
        )
        .withColumn("then", asof_entry)
        .select(
            "order_id",
            "product_id",
            "first_seen",
            F.col("then.snapshot_date").alias("price_date"),
            F.col("then.price").alias("price_at_arrival"),
            F.array_max("history")["price"].alias("latest_price"),
        )
    )
