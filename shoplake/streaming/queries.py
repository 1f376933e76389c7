"""Entry points that run the streaming jobs over a directory of raw tables.

Each function streams its source table from the beginning into new scratch tables and returns their contents
once all available input has been processed.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.times import MINUTE
from shoplake.operators.conform import fits
from shoplake.schemas import FACT_PAGE_VIEWS, TableSpec
from shoplake.sinks.base import Refresh
from shoplake.sinks.database import Database, DatabaseTable
from shoplake.sinks.files import FileTable
from shoplake.sinks.journal import JournalTable
from shoplake.sinks.targets import Target, read_targets, create_scratch_targets
from shoplake.sources.lake import read_archive
from shoplake.sources.messages import MessageTable
from shoplake.sources.raw_tables import get_latest_snapshot, message_backlog, read_table
from shoplake.sources.replay import (
    EARLIER,
    HOUR_LABEL_FORMAT,
    LAST_HOUR,
    Replay,
    replay_hourly,
    replay_in_spans,
    replay_split_at_last_hour,
)
from shoplake.streaming import archive, drills, totals, visitors
from shoplake.streaming.click_table import ClickTable
from shoplake.streaming.feeds import Feed, Schedule, supervise
from shoplake.streaming.health import HealthMonitor
from shoplake.streaming.merge_audit import MERGE_AUDIT, audited_merge_into
from shoplake.streaming.page_view_load import start_page_view_load
from shoplake.streaming.side_feeds import VISITOR_FEEDS
from shoplake.workspace import scratch_path

log = logging.getLogger(__name__)


def _run_and_resume(start: Callable[[], list[Feed]]) -> None:
    """Process all available input, then restart from the checkpoint, which should reprocess nothing."""
    supervise(*start())
    supervise(*start())


def _backlog_into(
    spark: SparkSession, data_dir: str, start: Callable[..., Feed], spec: TableSpec
) -> DataFrame:
    """Run `start(messages, table, schedule)` over the full click message backlog and return the table's contents."""
    messages = message_backlog(spark, data_dir).stream(spark)
    table = FileTable.scratch(spark, spec)
    schedule = Schedule.scratch(spark)
    _run_and_resume(lambda: [start(messages, table, schedule)])
    return table.read()


def _follow_history(
    spark: SparkSession, data_dir: str, name: str
) -> list[JournalTable | FileTable]:
    """Run one of the `VISITOR_FEEDS` once per replayed batch of click history and return its tables."""
    replay = replay_in_spans(
        read_table(spark, data_dir, "click_history"), "archived_at"
    )
    feed = VISITOR_FEEDS[name]
    clicks = visitors.read_archived_click_stream(spark, replay.inbox)
    tables = feed.tables(spark, scratch_path(spark, name))
    schedule = Schedule.scratch(spark)
    for _ in replay.deliveries():
        supervise(feed.start(clicks, *tables, schedule))
    return tables


def fact_page_views_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream view counts per minute and page into two independent targets and return the contents of both."""
    source = message_backlog(spark, data_dir)
    targets = create_scratch_targets(spark)
    quarantine_dir = scratch_path(spark, "quarantine")
    schedule = Schedule.scratch(spark)
    _run_and_resume(
        lambda: start_page_view_load(spark, source, targets, quarantine_dir, schedule)
    )
    return read_targets(
        {target.name: target.keyed_table(spark, FACT_PAGE_VIEWS) for target in targets}
    )


def click_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every valid JSON message and return each archived line with its partition date."""
    messages = message_backlog(spark, data_dir).stream(spark)
    lake_dir = scratch_path(spark, "lake")
    schedule = Schedule.scratch(spark)
    _run_and_resume(
        lambda: [
            archive.start_archive(
                messages, lake_dir, schedule, archive.BULK_RECORD_LIMIT
            )
        ]
    )
    return read_archive(spark, lake_dir)


def click_dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that cannot be loaded into the page-view fact, with rejection reason and payload size."""
    messages = message_backlog(spark, data_dir).stream(spark)
    path = scratch_path(spark, "sorted-messages")
    schedule = Schedule.scratch(spark)
    _run_and_resume(lambda: [archive.start_message_routing(messages, path, schedule)])
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).alias(
        "payload_bytes"
    )
    return archive.read_dead_letters(spark, path).select(
        "message_id", "received_at", "reason", payload_bytes
    )


def country_actions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, cart additions and checkouts per minute and user country."""

    def load_current_users() -> DataFrame:
        return get_latest_snapshot(read_table(spark, data_dir, "user_snapshots"))

    def start(messages: DataFrame, table: FileTable, schedule: Schedule) -> Feed:
        return totals.start_country_actions(
            messages, load_current_users, table, schedule
        )

    return _backlog_into(spark, data_dir, start, totals.COUNTRY_ACTIONS)


def click_schema_upgrade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all clicks into one table, upgrading the job to the wider schema before the last hour of input."""
    replay = replay_split_at_last_hour(read_table(spark, data_dir, "click_messages"))
    messages = MessageTable(replay.inbox).stream(spark)
    schedule = Schedule.scratch(spark)
    table = ClickTable(spark, scratch_path(spark, "clicks"))
    for schema_version, delivery in enumerate((EARLIER, LAST_HOUR), 1):
        replay.release(delivery)
        supervise(table.start(messages, schedule, schema_version))
    return table.read()


def page_views_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views before a simulated feed crash and after recovery."""
    replay = replay_split_at_last_hour(read_table(spark, data_dir, "click_messages"))
    return drills.run_crash_drill(
        spark, replay, FileTable.scratch(spark, FACT_PAGE_VIEWS)
    )


def page_views_sink_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views in two targets during an outage of one, and after that target has caught up."""
    replay = replay_split_at_last_hour(read_table(spark, data_dir, "click_messages"))
    operational, warehouse = (
        target.keyed_table(spark, FACT_PAGE_VIEWS)
        for target in create_scratch_targets(spark)
    )
    return drills.run_outage_drill(spark, replay, operational, warehouse)


def stream_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for both page-view feeds across an outage drill: normal operation, stall and recovery."""
    replay = replay_split_at_last_hour(read_table(spark, data_dir, "click_messages"))
    operational, warehouse = (
        target.keyed_table(spark, FACT_PAGE_VIEWS)
        for target in create_scratch_targets(spark)
    )
    monitor = HealthMonitor(
        spark, MessageTable(replay.inbox), scratch_path(spark, "health")
    )
    drills.run_outage_drill(spark, replay, operational, warehouse, watch=monitor)
    return monitor.read()


def click_redelivery_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived click events with redelivered duplicates removed."""
    return _follow_history(spark, data_dir, "unique_clicks")[0].read()


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user session with its start and end times and its click, cart addition and checkout counts."""
    [sessions] = _follow_history(spark, data_dir, "user_sessions")
    sessions.compact(Refresh.single(spark))
    return sessions.read()


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart addition with the checkout that followed within 30 minutes, if any."""
    return _follow_history(spark, data_dir, "cart_outcomes")[0].read()


def user_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's click count, first and last event times, last page and action, and open cart count."""
    return visitors.current_user_states(*_follow_history(spark, data_dir, "user_state"))


def order_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily snapshots one at a time and return the latest version of each order."""
    replay = Replay(
        read_table(spark, data_dir, "order_snapshots"),
        F.col("snapshot_date"),
        "snapshot_date",
    )
    table = FileTable.scratch(spark, totals.KNOWN_ORDERS)
    schedule = Schedule.scratch(spark)
    for _ in replay.deliveries():
        supervise(
            totals.start_order_arrivals(
                totals.read_order_stream(spark, replay.inbox), table, schedule
            )
        )
    return table.read().drop("dates")
