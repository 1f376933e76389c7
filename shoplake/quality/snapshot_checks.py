"""Data-quality checks on the user, product and order snapshots, before any cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.text import first_matching_label
from shoplake.operators.cleaning import (
    drop_incomplete,
    is_complete,
    missing_value_flags,
)
from shoplake.operators.conform import find_key_violations
from shoplake.operators.joins import skew_lookup_join
from shoplake.operators.order_fact import ShopTables

SNAPSHOT_KEYS = {"users": "user_id", "products": "product_id", "orders": "order_id"}


def _union_labelled_reports(reports: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)


def profile_incomplete_rows(snapshots: ShopTables) -> DataFrame:
    """Count the rows dropped as incomplete per table and date, along with the missing values in each column.

    `sole_cause_count` is the number of rows in which only that column is missing.
    """
    return _union_labelled_reports(
        {name: _count_incomplete_rows(df) for name, df in snapshots._asdict().items()}
    )


def _count_incomplete_rows(df: DataFrame) -> DataFrame:
    missing_flags = missing_value_flags(df.drop("snapshot_date"))
    num_missing = sum(is_missing.cast("int") for is_missing in missing_flags.values())
    metrics_per_column = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(num_missing > 0).alias("dropped_count"),
            F.count_if(is_missing).alias("missing_count"),
            F.count_if(is_missing & (num_missing == 1)).alias("sole_cause_count"),
        )
        for name, is_missing in missing_flags.items()
    ]
    return df.groupBy("snapshot_date").agg(F.inline(F.array(*metrics_per_column)))


def find_duplicate_and_null_keys(snapshots: ShopTables) -> DataFrame:
    """Return null or duplicate keys per snapshot date. A `version_count` of 1 means harmless exact duplicates."""
    keyed_dfs = {
        name: getattr(snapshots, name).withColumnRenamed(key, "key_value")
        for name, key in SNAPSHOT_KEYS.items()
    }
    return _union_labelled_reports(
        {
            name: find_key_violations(df, ["snapshot_date", "key_value"])
            for name, df in keyed_dfs.items()
        }
    )


def deliveries(snapshots: ShopTables, max_drop_percent: int = 10) -> DataFrame:
    """Compare each table's row count with its previous upload, for every date from the first snapshot to the last.

    A load overwrites the whole fact table, so a truncated export would silently delete orders. `status` is `missing`
    if there was no upload, `shrunk` if the row count fell by more than `max_drop_percent`, and `ok` otherwise.
    """
    upload_counts_df = _union_labelled_reports(
        {
            name: df.groupBy("snapshot_date").count()
            for name, df in snapshots._asdict().items()
        }
    )
    date_spine_df = upload_counts_df.agg(
        F.explode(F.sequence(F.min("snapshot_date"), F.max("snapshot_date"))).alias(
            "snapshot_date"
        )
    )
    expected_df = date_spine_df.withColumn(
        "table_name", F.explode(F.lit(list(ShopTables._fields)))
    )
    previous_count = F.last("count", ignorenulls=True).over(
        Window.partitionBy("table_name")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_max_drop = 100 * F.col("count") < (100 - max_drop_percent) * previous_count
    return expected_df.join(
        upload_counts_df, ["table_name", "snapshot_date"], "left"
    ).select(
        "table_name",
        "snapshot_date",
        F.zeroifnull("count").alias("row_count"),
        previous_count.alias("previous_row_count"),
        first_matching_label(
            {
                "missing": F.isnull("count"),
                "shrunk": exceeds_max_drop,
                "ok": F.lit(True),
            }
        ).alias("status"),
    )


def find_amended_orders(order_snapshots_df: DataFrame) -> DataFrame:
    """Return complete orders that differ from their previous snapshot, with `changed_columns` and the old measures.

    Orders are deduplicated per date by keeping the highest row, ordered by amount, quantity, user ID and product ID.
    """
    tracked_columns = ["total_amount", "quantity", "user_id", "product_id"]
    daily_groups = drop_incomplete(order_snapshots_df).groupBy(
        "order_id", "snapshot_date"
    )
    # After deduplication an order has one row per date, so the number of dates bounds each window partition.
    order_window = Window.partitionBy("order_id").orderBy("snapshot_date")
    versions_df = daily_groups.agg(
        F.max(F.struct(*tracked_columns)).alias("new")
    ).withColumns(
        {
            "old": F.lag("new").over(order_window),
            "previous_date": F.lag("snapshot_date").over(order_window),
        }
    )
    changed_columns = [
        F.when(F.col(f"old.{name}") != F.col(f"new.{name}"), F.lit(name))
        for name in tracked_columns
    ]
    return versions_df.filter("old <> new").select(
        "order_id",
        "snapshot_date",
        "previous_date",
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        F.col("old.quantity").alias("old_quantity"),
        "new.quantity",
        F.col("old.total_amount").alias("old_total_amount"),
        "new.total_amount",
    )


def find_dropped_orders(tables: ShopTables) -> DataFrame:
    """Return the order rows dropped by cleaning or the two inner joins, each with the first matching `reason`."""
    orders_df = tables.orders.select(
        "order_id",
        "user_id",
        "product_id",
        is_complete(tables.orders).alias("complete"),
    )
    for dimension_df, join_key in (
        (tables.users, "user_id"),
        (tables.products, "product_id"),
    ):
        completeness_df = dimension_df.groupBy(join_key).agg(
            F.bool_or(is_complete(dimension_df)).alias(f"usable_{join_key}")
        )
        orders_df = skew_lookup_join(orders_df, completeness_df, [join_key], "left")
    reason = first_matching_label(
        {
            "incomplete_order": ~F.col("complete"),
            "unknown_user": F.isnull("usable_user_id"),
            "incomplete_user": ~F.col("usable_user_id"),
            "unknown_product": F.isnull("usable_product_id"),
            "incomplete_product": ~F.col("usable_product_id"),
        }
    )
    return orders_df.select(
        "order_id", "user_id", "product_id", reason.alias("reason")
    ).filter("reason IS NOT NULL")
