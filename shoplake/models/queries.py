"""Entry points that train and apply each model on a directory of raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.models.categories import impute_categories
from shoplake.models.forecast import hourly_forecast
from shoplake.models.propensity import predict_checkout_propensity
from shoplake.models.recommendations import Recommender
from shoplake.models.returns import return_chances
from shoplake.models.segments import segment_buyers
from shoplake.models.training import get_holdout_start
from shoplake.operators.baskets import get_distinct_purchases
from shoplake.operators.order_fact import build_order_fact
from shoplake.sources.raw_tables import (
    read_latest_shop_snapshot,
    get_earliest_date,
    get_latest_snapshot,
    read_table,
    get_snapshot,
)
from shoplake.workspace import materialize

log = logging.getLogger(__name__)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per buyer from the earliest order snapshot, and log the hit rate on the latest."""
    orders = read_table(spark, data_dir, "order_snapshots")
    recommender = Recommender(
        get_distinct_purchases(get_snapshot(orders, get_earliest_date(orders)))
    )
    recommendations = materialize(recommender.suggest(), "suggestions")
    hit_rates = recommender.hit_rates(
        recommendations, get_distinct_purchases(get_latest_snapshot(orders))
    )
    log.info(
        "Hit rate on %d buyers: %s, against %s for suggesting the best sellers",
        *hit_rates
    )
    return recommendations


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by order count, revenue and category count."""
    return segment_buyers(build_order_fact(read_latest_shop_snapshot(spark, data_dir)))


def session_checkout_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout-week session's checkout probability after three clicks, with the actual outcome."""
    clicks = read_table(spark, data_dir, "click_history")
    return predict_checkout_propensity(clicks, get_holdout_start(clicks))


def visitor_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known visitor's probability of returning in the holdout week, with the actual outcome."""
    clicks = read_table(spark, data_dir, "click_history")
    return return_chances(clicks, get_holdout_start(clicks))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly views, cart additions and checkouts for the holdout week."""
    clicks = read_table(spark, data_dir, "click_history")
    return hourly_forecast(clicks, get_holdout_start(clicks))


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product categories. Product IDs ending in 0 are held out for evaluation."""
    products = get_latest_snapshot(read_table(spark, data_dir, "product_snapshots"))
    purchases = get_distinct_purchases(
        get_latest_snapshot(read_table(spark, data_dir, "order_snapshots"))
    )
    return impute_categories(
        products, purchases, held_out=F.col("product_id").endswith("0")
    )
