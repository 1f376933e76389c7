"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from shoplake import storage
from shoplake.catalog import QUERIES
from shoplake.config import load_targets, create_message_store
from shoplake.plans import (
    click_upkeep,
    erasure,
    ingestion,
    order_loads,
    seeding,
    typed_tables,
)
from shoplake.plans.reconciliation import DIFFERENCE_TYPES, reconcile
from shoplake.plans.warehouse import Warehouse
from shoplake.schemas import FACT_PAGE_VIEWS
from shoplake.sinks.base import Refresh
from shoplake.sinks.files import FileTable
from shoplake.sources import synthetic
from shoplake.sources.csv_files import read_csv_with_inferred_schema
from shoplake.sources.lake import read_archived_clicks
from shoplake.sources.messages import JsonLinesFolder, MessageStore
from shoplake.sources.raw_tables import read_snapshots, read_table, list_snapshot_dates
from shoplake.streaming.archive import start_message_routing
from shoplake.streaming.click_table import ClickTable
from shoplake.streaming.counts import PAGE_VIEW_QUARANTINE, CountingRules
from shoplake.streaming.feeds import Schedule, supervise
from shoplake.streaming.health import HealthMonitor
from shoplake.streaming.side_feeds import COUNT_FEEDS, VISITOR_FEEDS
from shoplake.streaming.visitors import to_click_records
from shoplake.workspace import scratch_path

log = logging.getLogger(__name__)

MAX_PRINTED_ROWS = 1000


class TargetMismatchError(RuntimeError):
    """Raised when the fact tables of two targets differ."""


def _get_click_store(args: Namespace) -> MessageStore:
    return create_message_store(args.clicks, dict(args.click_option))


def _schedule(args: Namespace) -> Schedule:
    return Schedule(
        args.progress, None if args.catch_up else args.every, args.retry_after
    )


def seed(spark: SparkSession, args: Namespace) -> None:
    """Generate Users.csv, Products.csv and Orders.csv."""
    seeding.seed_shop(
        spark, args.folder, args.users, args.products, args.orders, args.seed
    )


def backlog(spark: SparkSession, args: Namespace) -> None:
    """Publish a backlog of synthetic clicks."""
    clicks = synthetic.generate_click_backlog(
        spark, args.count, args.users, args.start, args.end, args.seed
    )
    seeding.publish_clicks(clicks, _get_click_store(args))


def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic clicks at a fixed rate until stopped."""
    clicks = synthetic.generate_click_stream(
        spark, args.per_second, args.users, args.seed
    )
    supervise(
        seeding.start_publishing(
            clicks, _get_click_store(args), Schedule(args.progress, "1 second")
        )
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Republish archived clicks from the lake."""
    seeding.publish_clicks(
        read_archived_clicks(spark, args.lake, args.since), _get_click_store(args)
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files from a drop folder into the lake, then archive the click stream there."""
    ingestion.run_ingestion(
        spark,
        {args.day: args.drop},
        _get_click_store(args),
        args.lake,
        _schedule(args),
        args.record_limit,
    )


def schema(spark: SparkSession, args: Namespace) -> None:
    """Print the inferred schema of a CSV file."""
    read_csv_with_inferred_schema(spark, args.file).printSchema()


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert each ingested CSV file to a typed table and print its column profile."""
    tables = typed_tables.store_typed_tables(spark, args.lake, args.tables, args.since)
    typed_tables.profile_tables(spark, tables).orderBy(1, 2, 3).show(
        MAX_PRINTED_ROWS, truncate=False
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite fact_orders in every target, then stream updates to fact_page_views."""
    warehouse = Warehouse(
        spark, load_targets(args.targets), args.quarantine, _schedule(args)
    )
    click_store = _get_click_store(args)
    if args.reset:
        warehouse.reset()
    monitor = HealthMonitor(spark, click_store, args.health) if args.health else None
    rules = CountingRules(
        args.lateness,
        args.drop_redeliveries,
        args.max_clock_lead,
        report_late=bool(args.health),
    )
    warehouse.run(
        args.lake,
        args.day,
        click_store,
        rules,
        args.incremental,
        monitor,
        args.by_header,
    )
    warehouse.summary().show(2 * len(warehouse.targets), truncate=False)


def count(spark: SparkSession, args: Namespace) -> None:
    """Maintain an additional windowed count over the click stream."""
    feed = COUNT_FEEDS[args.counts]
    rules = CountingRules(
        args.lateness, args.drop_redeliveries, args.max_clock_lead, report_late=False
    )
    supervise(
        feed.start(
            _get_click_store(args).stream(spark),
            *feed.tables(spark, args.tables),
            _schedule(args),
            rules,
        )
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of deduplicated clicks, sessions, cart outcomes or user states from the click stream."""
    feed = VISITOR_FEEDS[args.subject]
    source = _get_click_store(args)
    if isinstance(source, JsonLinesFolder):
        raise ValueError(
            "These feeds tell clicks apart by their message id, which JSON lines lack"
        )
    supervise(
        feed.start(
            to_click_records(source.stream(spark)),
            *feed.tables(spark, args.tables),
            _schedule(args),
        )
    )


def triage(spark: SparkSession, args: Namespace) -> None:
    """Split the click stream into valid and dead-letter messages."""
    supervise(
        start_message_routing(
            _get_click_store(args).stream(spark),
            f"{args.tables}/messages",
            _schedule(args),
        )
    )


def flatten(spark: SparkSession, args: Namespace) -> None:
    """Stream all clicks into a flat table. A newer job version adds columns and resumes from the checkpoint."""
    table = ClickTable(spark, f"{args.tables}/clicks")
    supervise(
        table.start(
            _get_click_store(args).stream(spark), _schedule(args), args.job_version
        )
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the order fact history from the daily snapshots."""
    snapshots = read_snapshots(spark, args.data)
    spec = order_loads.ORDER_HISTORY
    dates = [day for day in list_snapshot_dates(snapshots.orders) if day >= args.since]
    quarantine = FileTable(
        spark, order_loads.HISTORY_QUARANTINE, f"{args.quarantine}/{spec.name}"
    )
    order_loads.load_history(
        snapshots,
        dates,
        FileTable(spark, spec, f"{args.tables}/{spec.name}"),
        quarantine,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and compact the click history into a table partitioned by event date."""
    spec = click_upkeep.COMPACTED_CLICKS
    table = FileTable(spark, spec, f"{args.tables}/{spec.name}")
    click_upkeep.compact_clicks(
        read_table(spark, args.data, "click_history"), table, args.file_bytes
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute fact_page_views from the full click archive and overwrite it in every target."""
    tables = [
        target.keyed_table(spark, FACT_PAGE_VIEWS)
        for target in load_targets(args.targets)
    ]
    quarantine = FileTable(
        spark, PAGE_VIEW_QUARANTINE, f"{args.quarantine}/rebuilt_page_views"
    )
    click_upkeep.rebuild_page_views(spark, args.lake, tables, quarantine)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Correct fact_page_views in every target with late-arriving clicks from the archive."""
    clicks = read_archived_clicks(spark, args.lake, args.since)
    for target in load_targets(args.targets):
        table = target.keyed_table(spark, FACT_PAGE_VIEWS)
        corrected = click_upkeep.repair_page_views(
            table, clicks, Refresh.single(spark), args.since
        )
        log.info("Corrected %d counts in %s", corrected.count(), target.name)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Check that the fact tables in every target match those in the first."""
    baseline, *other_targets = load_targets(args.targets)
    if not other_targets:
        raise ValueError("A comparison takes at least two targets")
    diff_dir = args.differences or scratch_path(spark, "differences")
    mismatches = [
        f"{table} in {target.name}: {row_count} {diff_type} rows"
        for target in other_targets
        for table, *counts in reconcile(
            spark, baseline, target, f"{diff_dir}/{target.name}"
        ).collect()
        for diff_type, row_count in zip(DIFFERENCE_TYPES, counts)
        if row_count
    ]
    if mismatches:
        raise TargetMismatchError("; ".join(mismatches))
    log.info("All targets agree")


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the date-partitioned user, order and click tables, retaining their sales."""
    requests = spark.read.parquet(storage.escape_glob(args.requests))
    erasure.erase_users(spark, args.tables, requests).orderBy(1, 2).show(
        MAX_PRINTED_ROWS, truncate=False
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of raw tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
