"""Tests for user erasure, target reconciliation and click table schema evolution."""

import json
from datetime import date

import pytest

from shoplake.plans import erasure
from shoplake.plans.reconciliation import get_differences_table, reconcile
from shoplake.schemas import FACT_PAGE_VIEWS, MESSAGE_COLUMNS
from shoplake.sinks.targets import Target
from shoplake.sources.messages import MessageTable
from shoplake.sources.raw_tables import RAW_TABLES
from shoplake.streaming.click_table import ClickTable
from shoplake.streaming.feeds import supervise
from tests.support import assert_rows, utc_time, add_stream_file, make_df, page_view_row

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_erasure_removes_user_anonymizes_orders_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    rows = {
        "user_snapshots": [(MONDAY, "gone", None, "Mu")] * 2
        + [(TUESDAY, user_id, None, "Mu") for user_id in ("Gone", None)],
        "order_snapshots": [
            (MONDAY, "o1", "gone", "p", 1, 5.0),
            (MONDAY, "o2", "gone ", "p", 1, 5.0),
        ],
        "click_history": [
            (0, utc_time("10:00", 1), "e", user_id, "/", None, None)
            for user_id in ("gone", "other")
        ],
    }
    lake_root = str(tmp_path)
    requests_df = make_df(
        spark, {"user_id": "string"}, [("gone",), ("gone",), (None,), ("unknown",)]
    )
    erasure.write_daily_partitions(
        spark,
        lake_root,
        {name: make_df(spark, RAW_TABLES[name], rows[name]) for name in rows},
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    assert_rows(
        erasure.erase_users(spark, lake_root, requests_df),
        [
            ("user_snapshots", MONDAY, 2, 2, 0, 0, 0),
            ("user_snapshots", TUESDAY, 2, 0, 2, 1, 1),
            ("order_snapshots", MONDAY, 2, 1, 2, 1, 1),
            ("click_history", TUESDAY, 2, 1, 1, 1, 0),
        ],
    )
    files_after = set(tmp_path.rglob("*.parquet"))
    assert {file.parent for file in files_before & files_after} == {
        tmp_path / "user_snapshots/lake_date=2025-03-04"
    }
    orders_df = erasure.DATASETS[1].table(spark, lake_root).read()
    assert_rows(
        orders_df.select("order_id", "user_id", "total_amount"),
        [("o1", None, 5.0), ("o2", "gone ", 5.0)],
    )
    assert (
        erasure.erase_users(spark, lake_root, requests_df)
        .filter("affected_rows > 0")
        .isEmpty()
    )
    assert set(tmp_path.rglob("*.parquet")) == files_after


def test_reconciliation_stores_values_from_both_targets_for_each_mismatch(
    spark, tmp_path
):
    views_by_target = {
        "parquet": {"/same": 1, "/a": 1, "/changed": 1},
        "orc": {"/same": 1, "/a ": 1, "/changed": 2},
    }
    targets = [
        Target(name, name, {"path": str(tmp_path / name)}) for name in views_by_target
    ]
    for target in targets:
        rows = [
            page_view_row("10:00", *url_and_count)
            for url_and_count in views_by_target[target.name].items()
        ]
        target.table(spark, FACT_PAGE_VIEWS).replace(
            make_df(spark, FACT_PAGE_VIEWS.columns, rows)
        )
    counts_df = reconcile(spark, *targets, f"{tmp_path}/differences")
    assert_rows(
        counts_df, [("fact_orders", 0, 0, 0, 0), ("fact_page_views", 1, 1, 1, 1)]
    )
    differences_df = get_differences_table(
        spark, FACT_PAGE_VIEWS, f"{tmp_path}/differences"
    ).read()
    assert_rows(
        differences_df.selectExpr(
            "difference", "url", "expected.view_count AS expected", "actual.view_count"
        ),
        [
            ("missing", "/a", 1, None),
            ("surplus", "/a ", None, 1),
            ("different", "/changed", 1, 2),
        ],
    )


def test_upgrade_evolves_click_table_schema_without_rewriting_files(
    spark, tmp_path, schedule
):
    table = ClickTable(spark, str(tmp_path / "clicks"))
    input_dir = tmp_path / "inbox"
    payload = json.dumps(
        {
            "userid": 7,
            "url": 1.5,
            "action": True,
            "device": {"kind": "tv"},
            "tags": ["a", "b"],
        }
    ).encode()
    file_listings = []
    for version in (1, 2):
        # The second payload is deliberately malformed.
        add_stream_file(
            input_dir,
            MESSAGE_COLUMNS,
            [
                (version, utc_time("10:00"), payload),
                (-version, utc_time("10:00"), b"\xff"),
            ],
        )
        supervise(
            table.start(MessageTable(str(input_dir)).stream(spark), schedule, version)
        )
        file_listings.append(
            {
                (file, file.stat().st_mtime_ns)
                for file in (tmp_path / "clicks").rglob("*.parquet")
            }
        )

    assert file_listings[0] < file_listings[1]
    assert [
        "tags" in schema.names for _, schema in sorted(table.schemas().items())
    ] == [False, True]
    stored_df = table.read().select(
        "job_version", "userid", "url", "action", "device_kind", "tags"
    )
    assert_rows(
        stored_df, [(1, "7", None, None, None, None), (2, "7", None, None, "tv", "a,b")]
    )
    assert_rows(table.read_quarantined(), [(-1, b"\xff"), (-2, b"\xff")])
    with pytest.raises(ValueError, match="lacks stored columns"):
        table.start(MessageTable(str(input_dir)).stream(spark), schedule, 1)
