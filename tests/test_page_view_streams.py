"""Integration tests for file-source streaming queries: updates, late data, restarts, failures and health."""

import json
import time

import pytest
from shoplake.streaming.feeds import RefreshMetrics
from shoplake.streaming.health import sum_offsets
from shoplake.streaming.queries import stream_health_report
from tests.support import assert_rows, utc_time, sql_rows

TIMEOUT_SECONDS = 120


def test_refresh_metrics_sum_all_batches_and_count_replayed_batch_once():
    metrics = RefreshMetrics()
    for batch_id in (*range(5000), 4999):
        metrics.record(batch_id, late=2)
    assert (metrics.totals["late"], metrics.of(4999), metrics.of(0)) == (
        10_000,
        {"late": 2},
        {},
    )


def test_health_report_shows_outage_and_recovery(spark, shops):
    hourly_sql = "SELECT count(*) FROM click_messages GROUP BY date_trunc('hour', received_at) ORDER BY min(received_at)"
    *earlier_counts, last_hour_count = [
        count for (count,) in sql_rows(shops["odd"], hourly_sql)
    ]
    report_df = stream_health_report(spark, shops["odd"])
    healthy_rows = [(0, sum(earlier_counts), 0, False), (1, last_hour_count, 0, False)]
    assert_rows(
        report_df.select(
            "target", "refresh_no", "input_rows", "backlog_rows", "stalled"
        ),
        [
            (target, *row)
            for target in ("operational", "warehouse")
            for row in healthy_rows
        ]
        + [("warehouse", 1, None, last_hour_count, True)],
    )
    has_metrics = "input_rows_per_second > 0 AND state_rows > 0 AND state_bytes > 0 AND write_seconds > 0"
    assert report_df.filter(has_metrics).count() == 4


def test_kafka_offsets_are_summed_over_partitions():
    assert sum_offsets('{"clicks": {"0": 5, "1": 7}}') == 12
