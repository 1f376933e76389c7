"""Seeds the jobs' input locations with synthetic or archived data, for load tests and replays."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.clicks import click_to_json
from shoplake.schemas import ORDERS_CSV, PRODUCTS_CSV, USERS_CSV
from shoplake.session import run_concurrently
from shoplake.sources import synthetic
from shoplake.sources.csv_files import export_csv
from shoplake.sources.messages import MessageStore
from shoplake.streaming.feeds import Feed, Schedule, start_feed


def seed_shop(
    spark: SparkSession,
    folder: str,
    user_count: int,
    product_count: int,
    order_count: int,
    seed: int = 0,
) -> None:
    """Write the three CSV files to `folder` with the given row counts, overwriting existing ones."""
    exports = (
        (USERS_CSV, synthetic.users(spark, user_count, seed)),
        (PRODUCTS_CSV, synthetic.products(spark, product_count, seed)),
        (
            ORDERS_CSV,
            synthetic.orders(spark, order_count, user_count, product_count, seed),
        ),
    )
    run_concurrently(
        spark,
        *[
            partial(export_csv, df, f"{folder}/{layout.file_name}", layout)
            for layout, df in exports
        ],
    )


def publish_clicks(clicks: DataFrame, destination: MessageStore) -> None:
    """Publish each click as a JSON message without a key."""
    destination.publish(clicks.select(click_to_json().alias("payload")))


def start_publishing(
    clicks: DataFrame, destination: MessageStore, schedule: Schedule
) -> Feed:
    """Publish a stream of clicks with at-least-once delivery."""
    return start_feed(
        "publisher",
        clicks,
        lambda batch_df, refresh: publish_clicks(batch_df, destination),
        schedule,
    )
