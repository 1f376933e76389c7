"""Failure drills: replay real messages through the page-view feed, inject a failure and compare the counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import FACT_PAGE_VIEWS
from shoplake.sinks.base import KeyedTable, Refresh
from shoplake.sources.messages import MessageTable
from shoplake.sources.replay import EARLIER, LAST_HOUR, Replay
from shoplake.streaming.counts import (
    NOTHING_IS_LATE,
    start_page_views,
    upsert_valid_into,
)
from shoplake.streaming.feeds import Feed, FeedFailure, Schedule, Writer, supervise
from shoplake.workspace import materialize


class PlannedFailure(RuntimeError):
    """Raised by a drill to simulate a failure."""


def _make_feed_starter(
    spark: SparkSession, replay: Replay
) -> Callable[[str, Writer], Feed]:
    schedule = Schedule.scratch(spark)
    source = MessageTable(replay.inbox)
    return lambda name, writer: start_page_views(
        name, source.stream(spark), writer, schedule, NOTHING_IS_LATE
    )


def _supervise_injected_failure(
    *feeds: Feed, watch: Callable[[Feed], None] | None = None
) -> None:
    try:
        supervise(*feeds, watch=watch)
    except FeedFailure as failure:
        if not all(
            PlannedFailure.__name__ in str(error) for error in failure.errors.values()
        ):
            raise


def _read_view_counts(table: KeyedTable, alias: str) -> DataFrame:
    return table.read().select(*FACT_PAGE_VIEWS.key, F.col("view_count").alias(alias))


def run_crash_drill(
    spark: SparkSession, replay: Replay, table: KeyedTable
) -> DataFrame:
    """Crash the feed after it writes the last hour but before it commits the checkpoint, then restart it.

    Return each key's count before that hour (`count_before`) and after recovery (`view_count`).
    """
    start_feed = _make_feed_starter(spark, replay)
    write_batch = upsert_valid_into(table)

    def write_and_crash(counts: DataFrame, refresh: Refresh) -> None:
        write_batch(counts, refresh)
        raise PlannedFailure("crash between the write and the saving of progress")

    replay.release(EARLIER)
    supervise(start_feed("page_views", write_batch))
    before_crash_df = materialize(
        _read_view_counts(table, "count_before"), "before-crash"
    )
    replay.release(LAST_HOUR)
    _supervise_injected_failure(start_feed("page_views", write_and_crash))
    supervise(start_feed("page_views", write_batch))
    return before_crash_df.join(
        _read_view_counts(table, "view_count"), list(FACT_PAGE_VIEWS.key), "full"
    )


def run_outage_drill(
    spark: SparkSession,
    replay: Replay,
    operational: KeyedTable,
    warehouse: KeyedTable,
    watch: Callable[[Feed], None] | None = None,
) -> DataFrame:
    """Fail the warehouse feed for the last hour while the operational feed continues, then restart the failed feed.

    Return each key's counts in both sinks during the outage, and in the warehouse after recovery.
    """
    start_feed = _make_feed_starter(spark, replay)
    write_operational = upsert_valid_into(operational)
    write_warehouse = upsert_valid_into(warehouse)

    def fail_write(counts: DataFrame, refresh: Refresh) -> None:
        raise PlannedFailure("the warehouse is down")

    replay.release(EARLIER)
    supervise(
        start_feed("operational", write_operational),
        start_feed("warehouse", write_warehouse),
        watch=watch,
    )
    replay.release(LAST_HOUR)
    _supervise_injected_failure(
        start_feed("warehouse", fail_write),
        start_feed("operational", write_operational),
        watch=watch,
    )

    join_keys = list(FACT_PAGE_VIEWS.key)
    joined_df = _read_view_counts(operational, "operational_count").join(
        _read_view_counts(warehouse, "stale_warehouse_count"), join_keys, "full"
    )
    during_outage_df = materialize(joined_df, "during-outage")
    supervise(start_feed("warehouse", write_warehouse), watch=watch)
    return during_outage_df.join(
        _read_view_counts(warehouse, "warehouse_count"), join_keys, "full"
    )
