"""Entry points that run the sales, traffic and navigation reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics import (
    audience,
    cross_selling,
    customers,
    journeys,
    navigation,
    prices,
    sales,
    traffic,
)
from shoplake.operators.baskets import get_distinct_purchases
from shoplake.operators.order_fact import build_order_fact
from shoplake.sinks.files import FileTable
from shoplake.sources.raw_tables import (
    read_latest_shop_snapshot,
    get_latest_snapshot,
    read_table,
    list_snapshot_dates,
)


def _load_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_order_fact(read_latest_shop_snapshot(spark, data_dir))


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_history")


def _read_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_snapshots")


def _read_product_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_snapshots")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_purchases(
        get_latest_snapshot(_read_order_snapshots(spark, data_dir))
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by country and category, with all subtotals."""
    return sales.revenue_cube(_load_order_fact(spark, data_dir))


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each country and category."""
    return sales.get_top_products(_load_order_fact(spark, data_dir))


def daily_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and running revenue per category, dating each order by its first snapshot."""
    return sales.compute_revenue_by_arrival(
        _load_order_fact(spark, data_dir), _read_order_snapshots(spark, data_dir)
    )


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by lifetime spend and assign them to deciles."""
    return sales.compute_spend_deciles(_load_order_fact(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return sales.assign_abc_classes(_load_order_fact(spark, data_dir))


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, repeat buyers and revenue by signup month."""
    return sales.summarize_signup_cohorts(_load_order_fact(spark, data_dir))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect order amount outliers using each category's exact interquartile range."""
    return sales.detect_amount_outliers(_load_order_fact(spark, data_dir))


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quartiles and tail percentiles for each country and category."""
    return sales.estimate_amount_quantiles(_load_order_fact(spark, data_dir))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes between daily product snapshots."""
    return prices.detect_price_changes(_read_product_snapshots(spark, data_dir))


def orders_priced_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the list price as of its first snapshot, which the daily overwrite does not preserve."""
    return prices.join_prices_as_of_arrival(
        _read_order_snapshots(spark, data_dir), _read_product_snapshots(spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least two common buyers and compute their lift."""
    return cross_selling.find_frequent_pairs(_purchases(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into families connected by high buyer overlap."""
    return cross_selling.families(_purchases(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundles of three or four products with at least three buyers, with each member's confidence."""
    return cross_selling.find_frequent_bundles(_purchases(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view, add-to-cart and purchase metrics for each catalogue product."""
    products = get_latest_snapshot(_read_product_snapshots(spark, data_dir))
    orders = get_latest_snapshot(_read_order_snapshots(spark, data_dir))
    return customers.product_conversion(products, _read_clicks(spark, data_dir), orders)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per current user, combining order and clickstream metrics."""
    shop = read_latest_shop_snapshot(spark, data_dir)
    return customers.build_customer_profiles(
        shop.users, build_order_fact(shop), _read_clicks(spark, data_dir)
    )


def checkout_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose checkout count does not match their count of newly exported orders."""
    orders = _read_order_snapshots(spark, data_dir)
    return customers.find_unreconciled_checkouts(
        _read_clicks(spark, data_dir), orders, list_snapshot_dates(orders)
    )


def top_pages_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per hour, with their peak views per minute."""
    return traffic.get_top_pages(_read_clicks(spark, data_dir))


def site_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily views and visitors at every level of the URL path hierarchy."""
    return traffic.build_section_rollup(_read_clicks(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a page's views far exceed its average over the preceding hour."""
    return traffic.detect_traffic_spikes(_read_clicks(spark, data_dir))


def heavy_hitter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with at least 1% of a day's views."""
    return traffic.find_heavy_hitters(_read_clicks(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    return audience.weekly_retention(_read_clicks(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, 7-day and 28-day active users, plus new users."""
    return audience.count_rolling_active_users(_read_clicks(spark, data_dir))


def approx_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time visitors per page from stored daily sketches."""
    sketch_table = FileTable.scratch(spark, audience.PAGE_VISITOR_SKETCHES)
    sketch_table.replace(
        audience.build_page_visitor_sketches(_read_clicks(spark, data_dir))
    )
    return audience.estimate_page_visitors(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitor overlap for every pair of dates from stored daily sketches."""
    sketch_table = FileTable.scratch(spark, audience.AUDIENCE_SKETCHES)
    sketch_table.replace(
        audience.build_audience_sketches(_read_clicks(spark, data_dir))
    )
    return audience.estimate_audience_overlap(sketch_table.read())


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bounces, checkouts and session duration by landing page."""
    return journeys.summarize_landing_pages(_read_clicks(spark, data_dir))


def purchase_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each funnel step: view, add to cart and checkout."""
    return journeys.compute_daily_funnel(_read_clicks(spark, data_dir))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that inflate page views with 30 or more events within a minute."""
    return journeys.detect_click_bursts(_read_clicks(spark, data_dir))


def checkout_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each checkout to the user's last promotion page visit in the preceding week."""
    return journeys.attribute_checkouts(_read_clicks(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct users for each pair of source and target pages."""
    return navigation.compute_page_transitions(_read_clicks(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.compute_page_scores(_read_clicks(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the most viewed page over observed transitions."""
    return navigation.compute_click_depths(_read_clicks(spark, data_dir))


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a checkout from each page within ten further clicks."""
    return navigation.compute_checkout_probability(_read_clicks(spark, data_dir))
