"""The order fact: complete orders joined to their user and product."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.parsing import read_timestamp
from shoplake.operators.cleaning import drop_incomplete
from shoplake.operators.conform import fits
from shoplake.operators.joins import skew_lookup_join
from shoplake.schemas import FACT_ORDERS


class ShopTables(NamedTuple):
    """The three raw exported tables, with snake-case column names and `signup_date` as a string."""

    users: DataFrame
    products: DataFrame
    orders: DataFrame


def clean_shop_tables(tables: ShopTables) -> ShopTables:
    """Drop incomplete rows before parsing the signup date, so users with an unparseable date are kept."""
    users, products, orders = map(drop_incomplete, tables)
    return ShopTables(
        users.withColumn("signup_date", read_timestamp(F.col("signup_date"))),
        products.withColumnRenamed("price", "product_price"),
        orders,
    )


def join_orders(tables: ShopTables, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Inner-join cleaned orders to users and products on their ids and `extra_keys`. Duplicate ids fan out."""
    with_user = skew_lookup_join(tables.orders, tables.users, [*extra_keys, "user_id"])
    return skew_lookup_join(with_user, tables.products, [*extra_keys, "product_id"])


def find_rejected_order_ids(
    cleaned: ShopTables, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the order ids whose joined rows violate the fact's schema or key, with a `duplicate_key` flag.

    All rows with such an id are rejected. Joined rows are counted without being built, so the cost stays linear
    however many users and orders share an id, and only ids and flags are shuffled.
    """

    def is_invalid(df: DataFrame) -> Column:
        fact_columns = {
            name: data_type
            for name, data_type in FACT_ORDERS.columns.items()
            if name in df.columns
        }
        return ~fits(replace(FACT_ORDERS, columns=fact_columns, key=()))

    def aggregate_by_id(df: DataFrame, entity: str) -> DataFrame:
        measures = F.count("*").alias(f"{entity}_rows"), F.bool_or(
            is_invalid(df)
        ).alias(f"{entity}_faulty")
        return df.groupBy(*extra_keys, f"{entity}_id").agg(*measures)

    users, products, orders = cleaned
    order_keys = orders.select(
        *extra_keys,
        "order_id",
        "user_id",
        "product_id",
        is_invalid(orders).alias("order_faulty"),
    )
    return (
        join_orders(
            ShopTables(
                aggregate_by_id(users, "user"),
                aggregate_by_id(products, "product"),
                order_keys,
            ),
            extra_keys,
        )
        .groupBy(*extra_keys, "order_id")
        .agg(
            F.expr("count(*) > 1 OR max(greatest(user_rows, product_rows)) > 1").alias(
                "duplicate_key"
            ),
            F.expr("bool_or(order_faulty OR user_faulty OR product_faulty)").alias(
                "faulty"
            ),
        )
        .filter("duplicate_key OR faulty")
        .drop("faulty")
    )


def get_accepted_orders(
    cleaned: ShopTables, rejected_ids: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the joined rows of all orders not in `rejected_ids`, the output of `find_rejected_order_ids`."""
    orders = skew_lookup_join(
        cleaned.orders, rejected_ids, [*extra_keys, "order_id"], "left_anti"
    )
    joined = join_orders(cleaned._replace(orders=orders), extra_keys)
    # Use try_cast because the optimiser may push a cast below the join that filters out invalid values.
    return joined.select(
        *extra_keys,
        *[
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in FACT_ORDERS.columns.items()
        ],
    )


def build_order_fact(tables: ShopTables) -> DataFrame:
    """Return the rows a load would accept as a single lazy plan, for callers that do not need the rejected rows."""
    cleaned = clean_shop_tables(tables)
    return get_accepted_orders(cleaned, find_rejected_order_ids(cleaned))
