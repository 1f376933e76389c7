"""Tests for rebuilding, repairing and compacting the click tables."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.operators.conform import KeyViolationError
from shoplake.plans import click_upkeep
from shoplake.schemas import FACT_PAGE_VIEWS, MESSAGE_COLUMNS
from shoplake.sinks.base import Refresh
from shoplake.sinks.files import FileTable
from shoplake.sources.lake import import_archive
from tests.support import assert_rows, utc_time, make_df, page_view_row

LOG_COLUMNS = {**FACT_PAGE_VIEWS.columns, "refreshed_at": "timestamp"}


def make_lake(spark, folder: Path, clicks: list[tuple[str | None, str | None]]) -> str:
    """Create a lake with the given (url, time of day) clicks in its archive and return its path."""
    payloads = [
        json.dumps(
            {"url": url, "timestamp": time_of_day and utc_time(time_of_day).isoformat()}
        )
        for url, time_of_day in clicks
    ]
    messages = [
        (i, utc_time("12:00"), payload.encode()) for i, payload in enumerate(payloads)
    ]
    import_archive(make_df(spark, MESSAGE_COLUMNS, messages), str(folder))
    return str(folder)


def test_repair_only_increases_counts(spark):
    table = FileTable.scratch(spark, FACT_PAGE_VIEWS)
    unchanged_rows = [
        page_view_row("10:00", "/right", 1),
        page_view_row("10:00", "/ahead", 5),
        page_view_row("11:00", "/unarchived", 1),
    ]
    table.replace(
        make_df(
            spark,
            FACT_PAGE_VIEWS.columns,
            [page_view_row("10:00", "/short", 1), *unchanged_rows],
        )
    )
    urls = ["/right", "/ahead", "/short", "/short", "/absent", None, "x" * 256]
    clicks_df = make_df(
        spark,
        {"url": "string", "event_timestamp": "timestamp"},
        [(url, utc_time("10:00:30")) for url in urls],
    )

    assert click_upkeep.repair_page_views(
        table, clicks_df, Refresh.single(spark), since=date(2025, 3, 4)
    ).isEmpty()
    corrected_df = click_upkeep.repair_page_views(
        table, clicks_df, Refresh.single(spark)
    )
    assert_rows(
        corrected_df.select("url", "old_count", "view_count"),
        [("/short", 1, 2), ("/absent", 0, 1)],
    )
    assert click_upkeep.repair_page_views(
        table, clicks_df, Refresh.single(spark)
    ).isEmpty()
    assert_rows(
        table.read(),
        [
            page_view_row("10:00", "/short", 2),
            page_view_row("10:00", "/absent", 1),
            *unchanged_rows,
        ],
    )


def test_log_compaction_keeps_latest_count_and_validates_key_before_writing(spark):
    table = FileTable.scratch(spark, click_upkeep.COMPACTED_PAGE_VIEWS)
    log_rows = [
        (*page_view_row("10:00", "/a", count), utc_time(time_of_day))
        for count, time_of_day in ((4, "10:09"), (2, "10:00"), (3, "10:01"))
    ]
    click_upkeep.compact_page_view_log(make_df(spark, LOG_COLUMNS, log_rows), table)
    with pytest.raises(KeyViolationError):
        click_upkeep.compact_page_view_log(
            make_df(
                spark,
                LOG_COLUMNS,
                [(*page_view_row("10:00", None, 1), utc_time("10:00"))],
            ),
            table,
        )
    assert_rows(
        table.read(), [(*page_view_row("10:00", "/a", 4), utc_time("10:09"), 3, 5)]
    )


def test_compaction_writes_one_file_per_partition_unless_over_target_size(
    spark, tmp_path
):
    string_columns = dict.fromkeys(
        ("eventid", "userid", "url", "action"), F.md5(F.col("id").cast("string"))
    )
    timestamp_columns = dict.fromkeys(
        ("event_timestamp", "archived_at"), F.timestamp_seconds("id")
    )
    clicks_df = spark.range(80_000).withColumns(string_columns | timestamp_columns)
    table = FileTable(spark, click_upkeep.COMPACTED_CLICKS, str(tmp_path / "clicks"))

    def compact_and_count_files(target_file_bytes: int) -> int:
        click_upkeep.compact_clicks(clicks_df, table, target_file_bytes)
        assert table.read().count() == 80_000
        return len(list(Path(table.path).glob("event_date=1970-01-01/*.parquet")))

    assert compact_and_count_files(click_upkeep.TARGET_FILE_BYTES) == 1
    assert compact_and_count_files(500_000) > 2
