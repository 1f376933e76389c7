"""Tests that a small visitor feed micro-batch reads about the same number of rows regardless of history size."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shoplake.schemas import ACTIONS
from shoplake.sinks.files import FileTable
from shoplake.sources.raw_tables import RAW_TABLES
from shoplake.streaming.feeds import Schedule, supervise
from shoplake.streaming.reach import MAX_SPANS, Reach
from shoplake.streaming.side_feeds import VISITOR_FEEDS
from shoplake.streaming.visitors import CHECKOUTS, read_archived_click_stream
from tests.support import assert_rows, utc_time, add_stream_file, make_df

CLICKS_PER_HOUR = 1500


def count_rows_read(spark, run_id: str) -> int:
    """Return the number of rows read from files by all jobs of a streaming query, using Spark task metrics."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(run_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


@pytest.mark.parametrize("name", VISITOR_FEEDS)
def test_rows_read_by_small_batch_do_not_grow_with_history(spark, tmp_path, name):
    def measure_rows_read(history_hours: int) -> int:
        base_dir = tmp_path / str(history_hours)
        feed = VISITOR_FEEDS[name]
        timestamps = [
            utc_time("12:00") - timedelta(hours=i / CLICKS_PER_HOUR)
            for i in range(history_hours * CLICKS_PER_HOUR)
        ]
        history = [
            (i, ts, "evt1", f"user{i // 3}", "/", ts, ACTIONS[i % 3])
            for i, ts in enumerate(timestamps)
        ]
        late_and_new_events = [
            (-1, utc_time("11:30"), "checkout"),
            (-2, utc_time("12:01"), "add_to_cart"),
        ]
        new_batch = [
            (i, utc_time("12:01"), "evt2", "user1", "/", ts, action)
            for i, ts, action in late_and_new_events
        ]
        for clicks in (history, new_batch):
            add_stream_file(base_dir / "inbox", RAW_TABLES["click_history"], clicks)
            stream_df = read_archived_click_stream(spark, str(base_dir / "inbox"))
            run = feed.start(
                stream_df,
                *feed.tables(spark, str(base_dir)),
                Schedule(str(base_dir / "progress")),
            )
            supervise(run)
        return count_rows_read(spark, run.query.runId)

    assert 0 < measure_rows_read(30) <= 1.1 * measure_rows_read(3)


def test_sparse_clicks_are_covered_by_bounded_number_of_time_ranges(spark):
    rows = [(utc_time("10:00", day * day),) for day in range(40)]
    clicks_df = make_df(spark, {"time": "timestamp"}, rows)
    time_ranges = Reach.of(
        clicks_df, F.col("time"), F.col("time") + timedelta(minutes=61)
    )
    assert (len(time_ranges.hours), len(time_ranges.spans)) == (80, MAX_SPANS)
    stored_df = make_df(
        spark,
        {"time": "timestamp"},
        [*rows, (utc_time("09:59"),), (utc_time("10:00", 39 * 39 - 1),)],
    )
    assert_rows(stored_df.filter(time_ranges.touches("time")), rows)


def test_hour_partition_with_many_appends_is_compacted_into_one_file(spark, tmp_path):
    table = FileTable(spark, CHECKOUTS, str(tmp_path))
    rows = [(i, "u", utc_time(f"1{i // 3}:00")) for i in range(5)]
    for row in rows:
        table.insert(make_df(spark, CHECKOUTS.columns, [row]))
    table.consolidate(None, after=3)
    assert [
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in sorted(tmp_path.glob("hour=*"))
    ] == [1, 2]
    assert_rows(table.read(), rows)
