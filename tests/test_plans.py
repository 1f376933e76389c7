"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shoplake.analytics import queries
from shoplake.operators.clicks import parse_clicks
from shoplake.operators.joins import (
    blocked_join,
    skew_lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from shoplake.operators.windows import page_views
from shoplake.session import overridden
from shoplake.sources.raw_tables import read_repartitioned, read_table
from shoplake.workspace import materialize
from tests.support import make_df, collect_rows, sample_shop_dir

# These settings make Spark plan a few megabytes of test data as it would plan terabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, plan_of):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(90_000, numPartitions=8).withColumns(
        {"key": join_key, "text": F.md5(F.col("id").cast("string"))}
    )
    key_counts_df = df.groupBy("key").count()
    with overridden(spark, LARGE_TABLE_CONF):
        max_df = skew_lookup_join(df, key_counts_df, ["key"]).agg(
            F.max("count"), F.max("text")
        )
        assert max_df.collect()[0][0] == 30_000
        assert "SortMergeJoin(skew=true)" in plan_of(max_df)


def test_input_shared_by_semi_and_anti_join_is_scanned_and_shuffled_once(
    spark, plan_of
):
    columns = {"key": "string", "time": "int"}
    incoming_df = materialize(
        make_df(spark, columns, [(None, 1), ("", 1), ("", 1), ("a", None)]), "arrived"
    )
    stored_df = materialize(
        make_df(spark, columns, [(None, 1), ("a", None), ("a", None), ("b", 1)]),
        "stored",
    )
    with overridden(spark, LARGE_TABLE_CONF):
        unmatched_df = null_safe_anti_join(
            incoming_df,
            null_safe_semi_join(stored_df, incoming_df, list(columns)),
            list(columns),
        )
        assert unmatched_df.collect() == [("", 1), ("", 1)]
        assert plan_of(unmatched_df).partition("Initial Plan")[0].count("FileScan") == 2


def test_current_fact_report_pushes_down_snapshot_date_filter(spark, shops, plan_of):
    pushed_filters = re.findall(
        "PushedFilters: .*",
        plan_of(queries.revenue_cube(spark, shops["sample"]), "formatted"),
    )
    # Each snapshot is scanned twice: once to find the IDs to reject and once to read its values.
    assert len(pushed_filters) == 6
    assert all("EqualTo(snapshot_date," in filters for filters in pushed_filters)


def test_order_fact_duplicate_detection_avoids_sort_aggregate(spark, shops, plan_of):
    assert "SortAggregate" not in plan_of(queries.revenue_cube(spark, shops["sample"]))


def test_blocked_join_distributes_many_to_many_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("id div 5000 AS key", f"id AS of_{size}")
        for size in (99, 4000)
    )
    with overridden(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        rows_per_task = collect_rows(
            blocked_join(left_df, right_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert (
        sum(count for _, count in rows_per_task)
        == 99 * 4000
        > 5 * max(count for _, count in rows_per_task)
    )


def test_click_report_prunes_unused_columns(spark, shops, plan_of):
    plan = plan_of(queries.traffic_spikes(spark, shops["sample"]), "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<url:string,event_timestamp:timestamp>"
    ]


def test_messages_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, shops, plan_of
):
    plan = plan_of(
        page_views(parse_clicks(read_table(spark, shops["sample"], "click_messages")))
    )
    assert (
        plan.count("from_json("),
        plan.count("Exchange"),
        plan.count("partial_count"),
    ) == (1, 1, 1)


def test_top_n_limit_is_applied_before_shuffle(spark, shops, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(queries.top_products_per_market(spark, shops["sample"])),
    )


def test_files_and_directories_with_few_row_groups_are_repartitioned(
    spark, tmp_path, plan_of
):
    messages_df = read_repartitioned(spark, sample_shop_dir("sf0.1"), "click_messages")
    messages_df.write.parquet(f"{tmp_path}/many/click_messages.parquet")
    messages_df.repartition(1).write.parquet(f"{tmp_path}/one/click_messages.parquet")
    for shop_dir in (f"{tmp_path}/one", sample_shop_dir("sf0.1")):
        assert "RoundRobinPartitioning" in plan_of(
            read_repartitioned(spark, shop_dir, "click_messages")
        )
    for shop_dir in (f"{tmp_path}/many", sample_shop_dir("sf0.001")):
        assert "Exchange" not in plan_of(
            read_repartitioned(spark, shop_dir, "click_messages")
        )
