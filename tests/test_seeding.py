"""Test synthetic shop data for row counts, value ranges, referential integrity and determinism."""

from collections import Counter
from datetime import UTC

import numpy as np
import pytest

from shoplake.plans.queries import seed_click_backlog, seed_shop_tables
from shoplake.schemas import ACTIONS, CATEGORIES
from shoplake.session import overridden
from shoplake.sources import synthetic
from tests.support import (
    utc_time,
    collect_arrow,
    collect_rows,
    sample_shop_dir,
    sql_rows,
)

GENERATORS = {
    "users": lambda spark, seed: synthetic.users(spark, 200, seed),
    "products": lambda spark, seed: synthetic.products(spark, 200, seed),
    "orders": lambda spark, seed: synthetic.orders(spark, 200, 20, 20, seed),
    "clicks": lambda spark, seed: synthetic.generate_click_backlog(
        spark,
        200,
        20,
        utc_time("10:00").replace(tzinfo=UTC),
        utc_time("11:00").replace(tzinfo=UTC),
        seed,
    ),
}


def assert_approx_uniform(values, choices):
    counts = Counter(values)
    assert counts == pytest.approx(
        dict.fromkeys(choices, counts.total() / len(choices)), rel=0.3
    )


@pytest.mark.parametrize("generate", GENERATORS.values(), ids=GENERATORS)
def test_generated_rows_depend_on_seed_but_not_parallelism(spark, generate):
    def generate_rows(seed: int, parallelism: int) -> list[tuple]:
        with overridden(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(parallelism)}
        ):
            return sorted(collect_rows(generate(spark, seed)))

    assert (
        generate_rows(seed=1, parallelism=1)
        == generate_rows(seed=1, parallelism=7)
        != generate_rows(seed=2, parallelism=7)
    )


def test_generates_no_orders_without_users_or_products(spark):
    assert synthetic.orders(spark, 10, 0, 5, seed=0).isEmpty()
    assert synthetic.orders(spark, 10, 5, 0, seed=0).isEmpty()


def test_seeded_tables_match_source_size_and_have_referential_integrity(spark):
    shop_dir = sample_shop_dir("sf0.01")
    *_, (order_count,) = sql_rows(
        shop_dir,
        "SELECT count(*) FROM order_snapshots GROUP BY snapshot_date ORDER BY snapshot_date",
    )
    fact_orders = collect_arrow(seed_shop_tables(spark, shop_dir)).to_pandas()
    assert sorted(fact_orders.order_id) == sorted(
        f"ord_{i}" for i in range(1, order_count + 1)
    )
    assert fact_orders.notna().all(axis=None)
    assert set(fact_orders.quantity) == set(range(1, 101))
    assert (
        fact_orders.total_amount.between(5, 1000).all()
        and fact_orders.product_price.between(5, 1000).all()
    )
    assert set(fact_orders.signup_date.dt.year) == set(range(2020, 2030))
    assert_approx_uniform(fact_orders.category, CATEGORIES)
    measures = fact_orders[["total_amount", "quantity", "product_price"]].astype(float)
    assert np.abs(measures.corr().to_numpy() - np.eye(3)).max() < 0.1


def test_seeded_backlog_matches_topic_size_and_is_ordered_by_event_time(spark):
    shop_dir = sample_shop_dir("sf0.01")
    [(message_count, start_time, end_time)] = sql_rows(
        shop_dir,
        "SELECT count(*), min(received_at), max(received_at) FROM click_messages",
    )
    [(user_count,)] = sql_rows(
        shop_dir, "SELECT count(DISTINCT user_id) FROM user_snapshots"
    )
    clicks = (
        collect_arrow(seed_click_backlog(spark, shop_dir))
        .to_pandas()
        .set_index("eventid")
    )
    event_times = clicks.event_timestamp[
        [f"evt{i}" for i in range(1, message_count + 1)]
    ]
    assert len(clicks) == message_count and clicks.notna().all(axis=None)
    assert event_times.is_monotonic_increasing and (
        event_times.iloc[0],
        event_times.iloc[-1],
    ) == (start_time, end_time)
    assert set(clicks.userid) == {f"user{i}" for i in range(1, user_count + 1)}
    assert_approx_uniform(clicks.action, ACTIONS)
