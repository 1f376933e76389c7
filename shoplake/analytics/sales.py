"""Sales reports. Each takes order fact rows, read from a target's table or produced by `build_order_fact`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.text import first_matching_label
from shoplake.operators.joins import skew_lookup_join
from shoplake.operators.ordered import top_per_group, with_rank, with_running_aggregate
from shoplake.schemas import MONEY_TYPE
from shoplake.workspace import materialize, materialize_with_metric

REVENUE_TYPE = "decimal(20,2)"

# Cumulative revenue share cutoffs for classes A and B, in percent.
ABC_THRESHOLDS = {"A": 80, "B": 95}
PERCENTILES = (25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 1000


def aggregate_sales(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `order_count` and `revenue`, grouped by `keys`."""
    revenue = F.sum("total_amount").cast(REVENUE_TYPE)
    return fact.groupBy(*keys).agg(
        F.count("*").alias("order_count"), revenue.alias("revenue")
    )


def sales_rollup_exprs() -> list[Column]:
    """Return expressions that roll up `order_count` and `revenue` from the output of `aggregate_sales`."""
    return [
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    ]


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by country and category, with all subtotals labelled by `grain`."""
    per_buyer = fact.groupBy("country", "category", "user_id").agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    grain = F.get(
        F.lit(["country_category", "country", "category", "total"]),
        F.grouping_id().cast("int"),
    )
    cube = per_buyer.cube("country", "category").agg(
        grain.alias("grain"),
        F.count_distinct("user_id").alias("buyer_count"),
        F.sum("units").alias("units"),
        *sales_rollup_exprs(),
    )
    return cube.select(
        "grain", "country", "category", "order_count", "buyer_count", "units", "revenue"
    )


def get_top_products(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by revenue for each country and category, breaking ties by smallest product id."""
    market_keys = ["country", "category"]
    product_sales = aggregate_sales(fact, *market_keys, "product_id")
    ranked = top_per_group(
        product_sales,
        market_keys,
        [F.desc("revenue"), "product_id"],
        limit,
        "product_rank",
    )
    return ranked.select(
        *market_keys, "product_rank", "product_id", "order_count", "revenue"
    )


def compute_revenue_by_arrival(
    fact: DataFrame, order_snapshots: DataFrame
) -> DataFrame:
    """Compute daily and running revenue per category by first snapshot date, since orders have no timestamp."""
    order_arrivals = order_snapshots.groupBy("order_id").agg(
        F.min("snapshot_date").alias("first_seen")
    )
    daily_sales = aggregate_sales(
        fact.join(order_arrivals, "order_id"), "first_seen", "category"
    )
    running_revenue = F.sum("revenue").over(
        Window.partitionBy("category").orderBy("first_seen")
    )
    return daily_sales.withColumn("running_revenue", running_revenue.cast(REVENUE_TYPE))


def compute_spend_deciles(fact: DataFrame) -> DataFrame:
    """Compute each buyer's exact `spend_rank` and `decile`, where 1 is the highest spend."""
    buyers, buyer_count = materialize_with_metric(
        aggregate_sales(fact, "user_id"), "buyers", F.count("*")
    )
    decile = F.expr(f"1 + 10 * (spend_rank - 1) div {max(buyer_count, 1)}")
    return with_rank(buyers, "revenue", "user_id", "spend_rank").withColumn(
        "decile", decile.cast("int")
    )


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Classify products with positive revenue by the cumulative revenue share of all higher-ranked products."""
    product_revenue = (
        aggregate_sales(fact, "product_id")
        .select("product_id", "revenue")
        .filter("revenue > 0")
    )
    products, total_revenue = materialize_with_metric(
        product_revenue, "products", F.sum("revenue")
    )
    with_sort_key = products.withColumn("negated", -F.col("revenue"))
    running_totals = with_running_aggregate(
        with_sort_key, [], ["negated", "product_id"], F.sum, "revenue", "running"
    )
    preceding_revenue = F.col("running").cast("decimal(30,2)") - F.col("revenue")
    class_conditions = {
        name: preceding_revenue * 100 < F.lit(total_revenue) * percent
        for name, percent in ABC_THRESHOLDS.items()
    }
    return running_totals.select(
        "product_id",
        "revenue",
        (F.col("running").cast("double") / F.lit(total_revenue).cast("double")).alias(
            "cumulative_share"
        ),
        first_matching_label({**class_conditions, "C": F.lit(True)}).alias("abc_class"),
    )


def summarize_signup_cohorts(fact: DataFrame) -> DataFrame:
    """Aggregate buyers, repeat buyers, orders and revenue by signup month. Unparseable dates are grouped as null."""
    buyers = aggregate_sales(
        fact, F.trunc("signup_date", "month").alias("signup_month"), "user_id"
    )
    return buyers.groupBy("signup_month").agg(
        F.count("*").alias("buyer_count"),
        F.count_if(F.col("order_count") > 1).alias("repeat_buyer_count"),
        *sales_rollup_exprs(),
    )


def detect_amount_outliers(fact: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find orders with amounts more than `iqr_multiplier` IQRs outside their category's exact quartiles."""
    orders = materialize(fact.select("order_id", "category", "total_amount"), "orders")
    amount_counts = materialize(
        orders.groupBy("category", "total_amount").count(), "amounts"
    )
    category_sizes = amount_counts.groupBy("category").agg(F.sum("count").alias("size"))
    running_counts = with_running_aggregate(
        amount_counts, ["category"], ["total_amount"], F.sum, "count", "last_position"
    )

    def compute_quartile(n: int) -> Column:
        return F.min(
            F.when(
                4 * F.col("last_position") >= n * F.col("size"), F.col("total_amount")
            )
        )

    quartiles = (
        skew_lookup_join(running_counts, category_sizes, ["category"])
        .groupBy("category")
        .agg(
            compute_quartile(1).alias("lower_quartile"),
            compute_quartile(3).alias("upper_quartile"),
        )
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    is_within_bounds = F.col("total_amount").between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    orders_with_quartiles = orders.join(materialize(quartiles, "quartiles"), "category")
    return orders_with_quartiles.filter(~is_within_bounds).select(
        *orders.columns, q1, q3
    )


def estimate_amount_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order amount percentiles per country and category, with a rank error of at most 0.1%."""
    cents = (F.col("total_amount") * 100).cast("bigint")
    estimates = F.percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    markets = fact.groupBy("country", "category").agg(
        F.count("*").alias("order_count"), estimates.alias("cents")
    )
    percentile_rows = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percent_level"), "cents")
    )
    return markets.select("country", "category", "order_count", percentile_rows).select(
        "country",
        "category",
        "percent_level",
        "order_count",
        (F.col("cents").cast("decimal(12,0)") / 100)
        .cast(MONEY_TYPE)
        .alias("amount_estimate"),
    )
