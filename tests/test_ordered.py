"""Tests that compare the range-partitioned window functions with plain Python on data with a hot key."""

from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from shoplake.catalog import QUERIES
from shoplake.operators import ordered
from shoplake.sql_definitions import load_definition
from tests.support import (
    assert_matches_sql,
    assert_rows,
    utc_time,
    collect_arrow,
    make_df,
)

COLUMNS = {"key": "string", "time": "timestamp", "id": "bigint", "value": "int"}


@pytest.fixture(autouse=True)
def cut_small_inputs_too(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_RANGE_ROWS", 1)


def generate_skewed_events(num_rows: int, seed: int) -> list[tuple]:
    """Generate events where about half share one key and about a third share one timestamp."""
    rng = Random(seed)
    keys = ["hot"] * 6 + [None, None, "", 'q"\\', "￿", "\N{SHOPPING TROLLEY}"]
    offsets = [0] * 50 + [
        rng.randrange(-50, 50) * 10**6 + rng.randrange(2) for _ in range(100)
    ]
    return [
        (
            rng.choice(keys),
            utc_time("10:00") + timedelta(microseconds=rng.choice(offsets)),
            row_id,
            rng.randint(-9, 9),
        )
        for row_id in range(num_rows)
    ]


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        rows_by_key[row[0]].append(row)
    return list(rows_by_key.values())


@pytest.mark.parametrize("count", [0, 1, 40, 3000])
def test_with_lead(spark, count):
    rows = generate_skewed_events(count, seed=1)
    expected = []
    for group in group_rows_by_key(rows):
        ids = [row[2] for row in group]
        expected += zip(ids, [*ids[1:], None])
    result_df = ordered.with_lead(
        make_df(spark, COLUMNS, rows), ["key"], ["time", "id"], ["id"]
    )
    assert_rows(result_df.select("id", "next_id"), expected)


@pytest.mark.parametrize(
    ("aggregate", "step"), [(F.sum, int.__add__), (F.max, max), (F.min, min)]
)
def test_with_running_aggregate(spark, aggregate, step):
    rows = generate_skewed_events(3000, seed=2)
    expected = []
    for group in group_rows_by_key(rows):
        expected += zip(
            [row[2] for row in group], accumulate([row[3] for row in group], step)
        )
    result_df = ordered.with_running_aggregate(
        make_df(spark, COLUMNS, rows),
        ["key"],
        ["time", "id"],
        aggregate,
        "value",
        "so_far",
    )
    assert_rows(result_df.select("id", "so_far"), expected)


def test_with_rank(spark):
    rows = generate_skewed_events(2000, seed=3)
    ranked_rows = sorted(rows, key=lambda row: (-row[3], row[2]))
    result_df = ordered.with_rank(make_df(spark, COLUMNS, rows), "value", "id", "rank")
    assert_rows(
        result_df.select("rank", "id"),
        [(rank, row[2]) for rank, row in enumerate(ranked_rows, 1)],
    )


@pytest.mark.parametrize(("direction", "sign"), [("before", -1), ("after", 1)])
def test_asof_join(spark, direction, sign):
    left_rows = generate_skewed_events(400, seed=4)
    right_rows = generate_skewed_events(400, seed=4)[100:]
    tolerance = timedelta(seconds=3)
    expected = []
    for key, time, left_id, _ in left_rows:
        candidates = [
            (sign * (row[1] - time), -row[2]) for row in right_rows if row[0] == key
        ]
        nearest = min(
            (
                candidate
                for candidate in candidates
                if timedelta(0) < candidate[0] <= tolerance
            ),
            default=None,
        )
        expected.append((left_id, nearest and -nearest[1]))
    input_dfs = make_df(spark, COLUMNS, left_rows), make_df(spark, COLUMNS, right_rows)
    result_df = ordered.asof_join(*input_dfs, "key", "time", "id", direction, tolerance)
    assert_rows(result_df.select("id", F.col("nearest.id").alias("found")), expected)


def test_hot_key_is_split_across_range_partitions(spark):
    partitioned_df = ordered._RangePartitioner(
        make_df(spark, COLUMNS, generate_skewed_events(6000, seed=5)),
        ["key"],
        ["time", "id"],
    ).placed()
    assert (
        partitioned_df.groupBy("key", "_home").count().agg(F.max("count")).first()[0]
        < 600
    )


@pytest.mark.parametrize(
    "name",
    [
        "page_transitions",
        "checkout_attribution",
        "burst_users",
        "click_lateness_profile",
        "customer_spend_deciles",
        "product_abc_classes",
        "order_amount_outliers",
    ],
)
def test_reports_match_sql_across_range_boundaries(spark, shops, name):
    assert_matches_sql(
        collect_arrow(QUERIES[name](spark, shops["odd"])),
        shops["odd"],
        load_definition(name),
    )
