"""Tests for product pair counting: scans and joins in the plan, and exact counts for edge cases and large baskets."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from shoplake.analytics.cross_selling import find_frequent_pairs
from shoplake.operators import baskets
from shoplake.session import overridden
from tests.support import assert_rows, make_df

PURCHASE_COLUMNS = {"user_id": "string", "product_id": "string"}


def test_pair_count_plan_has_no_redundant_scans_or_joins(spark, capsys):
    purchases_df = make_df(
        spark,
        PURCHASE_COLUMNS,
        [(user, product) for user in "uvw" for product in "abc"],
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = baskets.ProductSets.singles(purchases_df, 2).grow().counts()
        assert len(pairs_df.collect()) == 3
        pairs_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    # Expect two joins: the basket self-join, and the join of the separately handled buyers to the purchases.
    assert Counter(re.findall("FileScan|SortMergeJoin", plan)) == {
        "FileScan": 2,
        "SortMergeJoin": 2,
    }


@pytest.mark.parametrize("min_buyers", [2, 3, 4])
def test_pair_counts_match_brute_force(spark, monkeypatch, min_buyers):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 4)
    rng = Random(min_buyers)
    catalog = [f"p{i}" for i in range(40)]
    user_baskets = [
        sorted(rng.sample(catalog, size))
        for size in [30, 20, 13, 13, 13, *[5] * 20, *[2] * 20, *[1] * 20]
    ]
    purchases_df = make_df(
        spark,
        PURCHASE_COLUMNS,
        [
            (f"u{user}", item)
            for user, basket in enumerate(user_baskets)
            for item in basket
        ],
    )
    support = Counter(
        pair for basket in user_baskets for pair in combinations(basket, 2)
    )
    pairs_df = find_frequent_pairs(purchases_df, min_buyers).select(
        "product_a", "product_b", "common_buyers"
    )
    assert_rows(
        pairs_df,
        [(*pair, count) for pair, count in support.items() if count >= min_buyers],
    )


def test_counts_exclude_null_ids_and_duplicates_but_include_empty_ids_and_single_purchases(
    spark,
):
    shared_purchases = [
        (user, product)
        for user in ("", "u", "u", None)
        for product in ("é", "", "Z", None)
    ]
    orders_df = make_df(
        spark, PURCHASE_COLUMNS, [*shared_purchases, ("v", "Z"), ("w", None)]
    )
    expected = [
        ("", "Z", 2, 2, 3, 1.0),
        ("", "é", 2, 2, 2, 1.5),
        ("Z", "é", 2, 3, 2, 1.0),
    ]
    assert_rows(
        find_frequent_pairs(baskets.get_distinct_purchases(orders_df)), expected
    )


@pytest.mark.parametrize(
    "orders", [[], [("u", "a"), ("v", "a")], [("u", "a"), ("u", "b")]]
)
def test_returns_no_pairs_without_two_common_buyers(spark, orders):
    assert_rows(find_frequent_pairs(make_df(spark, PURCHASE_COLUMNS, orders)), [])
