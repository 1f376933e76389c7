"""Generates shop data of any size for load tests. Output is deterministic per seed, regardless of partitioning."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.draws import DeterministicRandom, format_serial_id
from shoplake.functions.times import to_micros
from shoplake.schemas import ACTIONS, CATEGORIES

# Inclusive ranges for generated values.
MONEY_RANGE = (5, 1000)
QUANTITY_RANGE = (1, 100)
SIGNUP_RANGE = (
    datetime(2020, 1, 1, tzinfo=UTC),
    datetime(2029, 12, 31, 23, 59, 59, tzinfo=UTC),
)

# Some names need quoting or contain non-ASCII characters, as in real exports.
COUNTRIES = (
    "Argentina",
    "Australia",
    "Brazil",
    "Canada",
    "Cocos (Keeling) Islands",
    "Côte d'Ivoire",
    "France",
    "Germany",
    "India",
    "Japan",
    "Korea, Republic of",
    "Morocco",
    "Türkiye",
    "United Kingdom",
    "United States",
)
SITE_SECTIONS = ("product", "category", "promo", "guide", "help")
PAGES_PER_SECTION = 1000


def _generate_serials(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(1, count + 1).toDF("serial")


def users(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate users with a signup time and a country. IDs start at `user1`."""
    rng = DeterministicRandom(seed, F.col("serial"))
    min_seconds, max_seconds = (int(bound.timestamp()) for bound in SIGNUP_RANGE)
    return _generate_serials(spark, count).select(
        format_serial_id("user", rng.serial).alias("user_id"),
        F.timestamp_seconds(rng.integer("signup", min_seconds, max_seconds)).alias(
            "signup_date"
        ),
        rng.choice("country", COUNTRIES).alias("country"),
    )


def products(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate products with a category and a price. IDs start at `prod1`."""
    rng = DeterministicRandom(seed, F.col("serial"))
    return _generate_serials(spark, count).select(
        format_serial_id("prod", rng.serial).alias("product_id"),
        rng.choice("category", CATEGORIES).alias("category"),
        rng.money("price", *MONEY_RANGE).alias("price"),
    )


def orders(
    spark: SparkSession, count: int, user_count: int, product_count: int, seed: int
) -> DataFrame:
    """Generate orders for existing users and products, or no rows if either count is zero. IDs start at `ord_1`.

    `total_amount` is sampled independently rather than computed as price times quantity.
    """
    rng = DeterministicRandom(seed, F.col("serial"))
    return _generate_serials(
        spark, count if user_count and product_count else 0
    ).select(
        format_serial_id("ord_", rng.serial).alias("order_id"),
        format_serial_id("user", rng.integer("buyer", 1, user_count)).alias("user_id"),
        format_serial_id("prod", rng.integer("product", 1, product_count)).alias(
            "product_id"
        ),
        rng.integer("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
        rng.money("amount", *MONEY_RANGE).alias("total_amount"),
    )


def _generate_clicks(
    serials: DataFrame, event_time: Column, user_count: int, seed: int
) -> DataFrame:
    rng = DeterministicRandom(seed, F.col("serial"))
    page = rng.integer("page", 1, PAGES_PER_SECTION).cast("string")
    return serials.select(
        format_serial_id("evt", rng.serial).alias("eventid"),
        format_serial_id("user", rng.integer("visitor", 1, user_count)).alias("userid"),
        F.concat(
            F.lit("/"), rng.choice("section", SITE_SECTIONS), F.lit("/"), page
        ).alias("url"),
        event_time.alias("event_timestamp"),
        rng.choice("action", ACTIONS).alias("action"),
    )


def generate_click_backlog(
    spark: SparkSession,
    count: int,
    user_count: int,
    start: datetime,
    end: datetime,
    seed: int,
) -> DataFrame:
    """Generate clicks evenly spaced from `start` to `end`, which must be timezone-aware. IDs start at `evt1`."""
    start_micros = to_micros(start - datetime.fromtimestamp(0, UTC))
    elapsed = F.expr(
        f"CAST(serial - 1 AS decimal(19,0)) * {to_micros(end - start)}L div {max(count - 1, 1)}L"
    )
    return _generate_clicks(
        _generate_serials(spark, count),
        F.timestamp_micros(elapsed + start_micros),
        user_count,
        seed,
    )


def generate_click_stream(
    spark: SparkSession, rows_per_second: int, user_count: int, seed: int
) -> DataFrame:
    """Generate an unbounded click stream, using the current time as the event time."""
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return _generate_clicks(
        rate_df.withColumn("serial", F.col("value") + 1),
        F.col("timestamp"),
        user_count,
        seed,
    )
