"""Tests comparing estimates with exact results, on edge-case data and at cardinalities where sketches are inexact."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplake.analytics import audience, queries, sales, traffic
from shoplake.sql_definitions import load_definition
from tests.support import assert_rows, collect_rows, sample_shop_dir, sql_rows


@pytest.fixture(params=["odd", "sample"])
def shop(request, shops) -> str:
    return shops["odd"] if request.param == "odd" else sample_shop_dir("sf0.01")


def assert_visitors_close(estimated_rows: list[tuple], exact_rows: list[tuple]):
    """Assert that visitor counts (the last column) are within 5% and all other columns match exactly."""
    assert len(estimated_rows) == len(exact_rows)
    expected = {row[:-1]: row[-1] for row in exact_rows}
    assert {row[:-1]: row[-1] for row in estimated_rows} == pytest.approx(
        expected, rel=0.05
    )


def large_user_base(spark):
    """Generate clicks for 300,000 users on each of two days, with 100,000 users active on both."""
    day = F.floor(F.col("id") / 300_000)
    event_time = F.timestamp_seconds(day * 86_400)
    user_id = (F.col("id") - day * 100_000).cast("string")
    return spark.range(600_000).withColumns(
        dict(
            userid=user_id,
            url=F.lit("/"),
            event_timestamp=event_time,
            archived_at=event_time,
        )
    )


def test_page_visitors(spark, shop):
    period_starts = {
        "day": "event_timestamp",
        "week": "date_trunc('week', event_timestamp)",
        "all": "NULL",
    }
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, url, count(*), count(DISTINCT userid)
            FROM ({load_definition("user_clicks")}) WHERE url IS NOT NULL GROUP BY ALL"""
        for grain, start in period_starts.items()
    )
    assert_visitors_close(
        collect_rows(queries.approx_page_visitors(spark, shop)),
        sql_rows(shop, exact_sql),
    )


def test_audience_overlap(spark, shop):
    exact_sql = "SELECT archived_at::DATE, list(userid) FROM click_history WHERE userid IS NOT NULL GROUP BY 1 ORDER BY 1"
    users_by_day = {day: set(ids) for day, ids in sql_rows(shop, exact_sql)}
    pairs = sorted(collect_rows(queries.approx_audience_overlap(spark, shop)))
    assert [pair[:2] for pair in pairs] == list(combinations(users_by_day, 2))
    for first_day, second_day, union_size, intersection_size in pairs:
        expected = len(users_by_day[first_day] | users_by_day[second_day]), len(
            users_by_day[first_day] & users_by_day[second_day]
        )
        assert (union_size, intersection_size) == pytest.approx(
            expected, abs=0.03 * expected[0]
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sketches_df = audience.build_page_visitor_sketches(large_user_base(spark))
    assert sketches_df.agg(F.max(F.length("visitors"))).first()[0] < 17_000
    estimates = dict(
        collect_rows(
            audience.estimate_page_visitors(sketches_df).select(
                "grain", "visitor_estimate"
            )
        )
    )
    assert estimates == pytest.approx(
        {"day": 300_000, "week": 500_000, "all": 500_000}, rel=0.03
    )
    [(_, _, union_size, intersection_size)] = collect_rows(
        audience.estimate_audience_overlap(
            audience.build_audience_sketches(large_user_base(spark))
        )
    )
    assert (union_size, intersection_size) == pytest.approx(
        (500_000, 100_000), abs=15_000
    )


def test_order_quantiles(spark, shop):
    fact_sql = load_definition("current_order_fact")
    exact_sql = f"SELECT country, category, list(total_amount ORDER BY total_amount) FROM ({fact_sql}) GROUP BY ALL"
    amounts_by_group = {
        (country, category): values
        for country, category, values in sql_rows(shop, exact_sql)
    }
    percentiles_by_group = defaultdict(list)
    for *group_key, percentile, order_count, estimate in collect_rows(
        queries.approx_order_quantiles(spark, shop)
    ):
        values, rank_tolerance = (
            amounts_by_group[tuple(group_key)],
            order_count / 100 + 1,
        )
        assert order_count == len(values) and estimate in values
        assert (
            bisect_left(values, estimate) + 1 - rank_tolerance
            <= order_count * percentile / 100
            <= bisect_right(values, estimate) + rank_tolerance
        )
        percentiles_by_group[tuple(group_key)].append(percentile)
    assert percentiles_by_group == dict.fromkeys(
        amounts_by_group, list(sales.PERCENTILES)
    )


def test_order_quantiles_for_large_group(spark):
    amount = (F.col("id") * 7919 % 100_000).cast("decimal(10,2)")
    fact_df = spark.range(100_000).withColumns(
        dict(country=F.lit("Mu"), category=F.lit("books"), total_amount=amount)
    )
    for percentile, estimate in collect_rows(
        sales.estimate_amount_quantiles(fact_df).select(
            "percent_level", "amount_estimate"
        )
    ):
        assert abs(estimate - percentile * 1000) <= 200


def test_heavy_hitters(spark, shop):
    exact_sql = """SELECT archived_at::DATE AS day, url, count(*) AS views, sum(views) OVER (PARTITION BY day) AS total
               FROM click_history WHERE url IS NOT NULL GROUP BY day, url QUALIFY 100 * views >= total"""
    assert_rows(queries.heavy_hitter_pages(spark, shop), sql_rows(shop, exact_sql))


def test_heavy_hitters_when_url_cardinality_far_exceeds_sketch_size(spark):
    url = (
        F.when(F.col("id") < 1000, "/in")
        .when(F.col("id") < 1999, "/just-out")
        .otherwise(F.col("id").cast("string"))
    )
    clicks_df = spark.range(100_000).withColumns(
        {"url": url, "archived_at": F.timestamp_seconds(F.lit(0))}
    )
    assert_rows(
        traffic.find_heavy_hitters(clicks_df).drop("archive_date"),
        [("/in", 1000, 100_000)],
    )
