"""Test the unique-clicks feed's read volume, and that skipping the lookup for new partitions adds no duplicates."""

from datetime import datetime, timedelta

import pytest

from shoplake.session import overridden
from shoplake.sinks.files import FileTable
from shoplake.sources.raw_tables import RAW_TABLES
from shoplake.streaming.feeds import Feed, FeedFailure, supervise
from shoplake.streaming.visitors import (
    UNIQUE_CLICKS,
    read_archived_click_stream,
    start_unique_clicks,
)
from tests.support import assert_rows, utc_time, add_stream_file
from tests.test_refresh_cost import count_rows_read


def make_event(event_time: datetime | None) -> tuple:
    return "evt1", "user1", "/", event_time, "view_item"


@pytest.fixture
def table(spark, tmp_path) -> FileTable:
    return FileTable(spark, UNIQUE_CLICKS, str(tmp_path / "clicks"))


@pytest.fixture
def take(spark, tmp_path, table, schedule):
    """Return a function that writes events to the source and runs the feed until all input is processed."""

    def ingest(*events: tuple) -> Feed:
        add_stream_file(
            tmp_path / "inbox",
            RAW_TABLES["click_history"],
            [(0, utc_time("00:00"), *event) for event in events],
        )
        feed = start_unique_clicks(
            read_archived_click_stream(spark, str(tmp_path / "inbox")), table, schedule
        )
        supervise(feed)
        return feed

    return ingest


def test_events_in_new_partitions_are_read_back_only_once(spark, table, take):
    existing_event = make_event(utc_time("09:00"))
    new_events = [
        make_event(utc_time("10:00") + timedelta(seconds=i)) for i in range(5000)
    ]
    take(existing_event)
    feed = take(existing_event, *new_events)
    assert (
        len(new_events)
        < count_rows_read(spark, feed.query.runId)
        < 2.1 * len(new_events)
    )
    assert_rows(table.read(), [existing_event, *new_events])


def test_deduplicates_edge_case_events_in_new_and_existing_partitions(table, take):
    event_times = [
        utc_time("09:59:59.999999"),
        utc_time("10:00"),
        datetime(1969, 12, 31, 23, 59),
        datetime(9999, 1, 1),
    ]
    null_events, blank_events = (
        [(text, text, text, time, text) for time in event_times] for text in (None, "")
    )
    take()
    take(make_event(None))
    assert_rows(table.read(), [])
    take(*null_events[::2], *null_events[::2])
    for _ in range(2):
        take(*null_events, *blank_events, *blank_events, make_event(None))
        assert_rows(table.read(), [*null_events, *blank_events])


def test_partition_with_interrupted_swap_is_not_treated_as_new(tmp_path, table, take):
    take(make_event(utc_time("10:00")))
    staging_dir = tmp_path / "clicks/.spark-staging-1"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    (tmp_path / "clicks/hour=2025-03-03-10").rename(staging_dir / "hour=2025-03-03-10")
    take(make_event(utc_time("10:00")), make_event(utc_time("10:01")))
    assert_rows(
        table.read(), [make_event(utc_time("10:00")), make_event(utc_time("10:01"))]
    )


def test_retried_refresh_recomputes_which_partitions_are_new(
    spark, monkeypatch, table, take
):
    original_insert = FileTable.insert

    def insert_and_crash(self, df):
        original_insert(self, df)
        raise OSError("made-up crash")

    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        with monkeypatch.context() as patch, pytest.raises(FeedFailure):
            patch.setattr(FileTable, "insert", insert_and_crash)
            take(make_event(utc_time("10:00")))
        take()
    assert_rows(table.read(), [make_event(utc_time("10:00"))])
