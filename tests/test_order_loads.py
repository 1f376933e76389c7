"""Tests for cleaning, joining, validating and loading orders."""

from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest

from shoplake.operators.cleaning import snake_case_columns
from shoplake.operators.conform import KeyViolationError, validate_primary_key
from shoplake.operators.order_fact import ShopTables, build_order_fact
from shoplake.schemas import FACT_ORDERS, ORDERS_CSV, PRODUCTS_CSV, USERS_CSV
from shoplake.sinks.database import Database, DatabaseTable
from shoplake.sources.raw_tables import RAW_TABLES
from tests.support import assert_rows, make_df

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
USER = ("u", "2020-01-02 03:04:05", "Avalon")
PRODUCT = ("p", "books", 9.99)


def make_order(order_id, user_id="u", product_id="p", quantity=1, amount=5.0):
    return order_id, user_id, product_id, quantity, amount


def make_shop_tables(spark, orders, users=(USER,), products=(PRODUCT,)) -> ShopTables:
    tables = {
        "user_snapshots": users,
        "product_snapshots": products,
        "order_snapshots": orders,
    }
    snapshot_dfs = [
        make_df(spark, RAW_TABLES[name], [(MONDAY, *row) for row in rows])
        for name, rows in tables.items()
    ]
    return ShopTables(*[df.drop("snapshot_date") for df in snapshot_dfs])


def write_landing_files(lake_root, day: date, *order_lines: str):
    landing_dir = lake_root / day.strftime("%Y/%m/%d")
    landing_dir.mkdir(parents=True)
    for layout, lines in (
        (USERS_CSV, [",".join(USER)]),
        (PRODUCTS_CSV, ["p,books,9.99"]),
        (ORDERS_CSV, order_lines),
    ):
        (landing_dir / layout.file_name).write_text(
            "\r\n".join([layout.header, *lines]), newline=""
        )


def test_amounts_are_rounded_half_up_from_shortest_decimal_representation(spark):
    amounts = {
        "1.01": 1.005,
        "2.68": 2.675,
        "-0.01": -0.005,
        "99999999.99": 99999999.994,
    }
    fact_df = build_order_fact(
        make_shop_tables(
            spark,
            [
                make_order(expected, amount=amount)
                for expected, amount in amounts.items()
            ],
        )
    )
    assert_rows(
        fact_df.select("order_id", "total_amount"),
        [(expected, Decimal(expected)) for expected in amounts],
    )


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_null_or_duplicate_primary_key_raises(spark, keys):
    validate_primary_key(
        make_df(spark, {"order_id": "string"}, [("a",), ("a ",), ("A",)]), FACT_ORDERS
    )
    with pytest.raises(KeyViolationError):
        validate_primary_key(
            make_df(spark, {"order_id": "string"}, [(key,) for key in keys]),
            FACT_ORDERS,
        )


def test_snake_case_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="collide"):
        snake_case_columns(
            make_df(spark, {"user id": "string", "User_Id": "string"}, [])
        )


def database_table(spark, spec) -> DatabaseTable:
    return DatabaseTable(spark, spec, Database.embedded(spark))
