"""Batch maintenance of the click tables: rebuilding and repairing the page-view fact, and compacting the archive."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.times import day_start
from shoplake.operators.conform import conform_values, fits, validate_primary_key
from shoplake.operators.versions import get_latest_per_key
from shoplake.operators.windows import page_views
from shoplake.schemas import (
    CLICK_COLUMNS,
    FACT_PAGE_VIEWS,
    FACT_PAGE_VIEWS_BY_DAY,
    Partitioning,
    TableSpec,
)
from shoplake.session import (
    CONCURRENT_WRITER_SETTINGS,
    overridden,
    clone_session,
    run_concurrently,
)
from shoplake.sinks.base import KeyedTable, Refresh, Table
from shoplake.sinks.files import FileTable
from shoplake.sources.lake import read_archived_clicks
from shoplake.workspace import materialize

TARGET_FILE_BYTES = 256 * 1024 * 1024

COMPACTED_PAGE_VIEWS = replace(
    FACT_PAGE_VIEWS_BY_DAY,
    name="compacted_page_views",
    columns={
        **FACT_PAGE_VIEWS.columns,
        "last_refresh": "timestamp",
        "version_count": "bigint",
        "overcount": "bigint",
    },
)
COMPACTED_CLICKS = TableSpec(
    "compacted_clicks",
    {**CLICK_COLUMNS, "archived_at": "timestamp", "event_date": "date"},
    key=tuple(CLICK_COLUMNS),
    partitioning=Partitioning.by_column("event_date"),
)


def rebuild_page_views(
    spark: SparkSession, lake: str, tables: Sequence[Table], quarantine: Table
) -> None:
    """Recompute the page-view fact from the full click archive, with no lateness limit, and overwrite each table."""
    session = clone_session(spark)
    flagged = page_views(read_archived_clicks(session, lake)).withColumn(
        "fits", fits(FACT_PAGE_VIEWS)
    )
    with overridden(session, CONCURRENT_WRITER_SETTINGS):
        counts = materialize(flagged, "page-views", split_by="fits")
    # Partition pruning on `fits` lets the table and quarantine writes each scan only their own rows.
    accepted = conform_values(counts.filter("fits"), FACT_PAGE_VIEWS).accepted
    rejected = conform_values(counts.filter("NOT fits"), FACT_PAGE_VIEWS).rejected
    run_concurrently(
        spark,
        *[partial(table.replace, accepted) for table in tables],
        partial(quarantine.replace, rejected)
    )


def repair_page_views(
    table: KeyedTable, clicks: DataFrame, refresh: Refresh, since: date = date.min
) -> DataFrame:
    """Increase stored counts to match the archived `clicks`, which include late events that the stream dropped.

    Returns the corrected rows as stored, with their `old_count`. Counts are never decreased, because the archive
    may lag behind the stream. Windows before the date `since` are neither read nor changed.
    """
    key = list(FACT_PAGE_VIEWS.key)
    is_recent = F.col("window_start") >= day_start(since)

    def compute_corrections() -> DataFrame:
        stored = (
            table.read()
            .filter(is_recent)
            .select(*key, F.col("view_count").alias("old_count"))
        )
        archived = page_views(clicks).filter(is_recent & fits(FACT_PAGE_VIEWS))
        return (
            archived.join(stored, key, "left")
            .fillna(0, "old_count")
            .filter("view_count > old_count")
        )

    corrections = refresh.once("corrections", compute_corrections)
    table.upsert(corrections, refresh)
    corrected = (
        table.read().filter(is_recent).join(corrections.select(*key, "old_count"), key)
    )
    return corrected.select(
        "window_start", "window_end", "url", "old_count", "view_count"
    )


def compact_page_view_log(change_log: DataFrame, table: Table) -> None:
    """Overwrite `COMPACTED_PAGE_VIEWS` from a change log of cumulative counts, versioned by `refreshed_at`.

    Only the latest count per key is correct. `overcount` is the amount by which summing the log would exceed it.
    """
    measures = [
        F.count("*").alias("version_count"),
        F.sum("view_count").alias("log_total"),
    ]
    latest = get_latest_per_key(
        change_log, table.spec.key, "refreshed_at", *measures
    ).withColumns(
        {
            "last_refresh": F.col("refreshed_at"),
            "overcount": F.col("log_total") - F.col("view_count"),
        }
    )
    compacted = materialize(table.spec.project(latest), "compacted")
    validate_primary_key(compacted, table.spec)
    table.replace(compacted)


def compact_clicks(
    clicks: DataFrame, table: FileTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Overwrite `COMPACTED_CLICKS` with the deduplicated archive, keeping the first delivery of each event.

    Each daily partition is written as one file, or split if its shuffle size exceeds `target_file_bytes`.
    """
    events = clicks.groupBy(*CLICK_COLUMNS).agg(
        F.min("archived_at").alias("archived_at")
    )
    aqe_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
        # AQE can split a partition only between map task outputs, so those must stay well below the target size.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            target_file_bytes // 256 + 1
        ),
    }
    with overridden(table.spark, aqe_settings):
        table.replace(events.withColumn("event_date", F.to_date("event_timestamp")))


def build_compaction_report(clicks: DataFrame, compacted: DataFrame) -> DataFrame:
    """Count input rows, retained events, events archived on another day and distinct event ids per event date."""
    before = clicks.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count("*").alias("input_rows")
    )
    after = compacted.groupBy("event_date").agg(
        F.count("*").alias("kept_rows"),
        F.count_if(F.to_date("archived_at") != F.col("event_date")).alias("moved_rows"),
        F.count_distinct("eventid").alias("distinct_event_ids"),
    )
    return before.join(
        after, F.col("day").eqNullSafe(F.col("event_date")), "left"
    ).select(
        F.col("day").alias("event_date"),
        "input_rows",
        "kept_rows",
        "moved_rows",
        "distinct_event_ids",
    )
