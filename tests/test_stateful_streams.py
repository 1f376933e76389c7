"""Test streams that keep their state in the sink table. Each micro-batch crashes after writing and is replayed."""

from dataclasses import replace
from datetime import date

import pytest

from shoplake.schemas import MESSAGE_COLUMNS, ORDER_COLUMNS
from shoplake.sinks.files import FileTable
from shoplake.sinks.journal import COMPACT_EVERY, JournalTable
from shoplake.sources.messages import MessageTable
from shoplake.sources.raw_tables import RAW_TABLES
from shoplake.streaming import totals, visitors
from shoplake.streaming.feeds import FeedFailure, start_feed, supervise
from shoplake.streaming.side_feeds import VISITOR_FEEDS
from tests.support import assert_rows, utc_time, add_stream_file, make_df

CART, CHECKOUT = "add_to_cart", "checkout"


@pytest.fixture(autouse=True)
def crash_after_each_first_write(monkeypatch):
    written_batch_ids = set()

    def start_failing_feed(name, rows, write, schedule, **options):
        def write_and_crash_once(batch_df, refresh):
            write(batch_df, refresh)
            if refresh.number not in written_batch_ids:
                written_batch_ids.add(refresh.number)
                raise OSError("made-up crash")

        return start_feed(name, rows, write_and_crash_once, schedule, **options)

    for module in (totals, visitors):
        monkeypatch.setattr(module, "start_feed", start_failing_feed)


def crash_and_recover(start_stream):
    with pytest.raises(FeedFailure) as exc_info:
        supervise(start_stream())
    assert "made-up crash" in str(exc_info.value.__cause__)
    supervise(start_stream())


def make_click(record_id, event_time, action="view_item", url="/", eventid="evt1"):
    return record_id, utc_time("00:00"), eventid, "user1", url, event_time, action


@pytest.fixture(params=[1, COMPACT_EVERY], ids=["compacted", "journaled"])
def job(request, spark, tmp_path, schedule):
    """Return a factory for jobs over archived clicks. Calling a job ingests clicks and returns its result."""

    def make_job(name):
        feed = VISITOR_FEEDS[name]
        tables = [
            (
                replace(table, compact_every=request.param)
                if isinstance(table, JournalTable)
                else table
            )
            for table in feed.tables(spark, str(tmp_path))
        ]

        def ingest(*clicks):
            add_stream_file(tmp_path / "inbox", RAW_TABLES["click_history"], clicks)
            stream = visitors.read_archived_click_stream(spark, str(tmp_path / "inbox"))
            crash_and_recover(lambda: feed.start(stream, *tables, schedule))
            return feed.result(*tables)

        return ingest

    return make_job


@pytest.mark.parametrize("job", [COMPACT_EVERY], indirect=True)
def test_drops_duplicate_after_a_year_but_keeps_distinct_event_with_reused_id(job):
    ingest = job("unique_clicks")
    ingest(
        make_click(1, utc_time("10:00"), url=None),
        make_click(2, utc_time("10:00"), url=None),
        make_click(3, utc_time("10:00", day=365)),
    )
    unique_clicks = ingest(
        make_click(4, utc_time("10:00"), url=None),
        make_click(5, utc_time("10:00:00.000001"), url=None),
        make_click(6, None),
    )
    assert_rows(
        unique_clicks.select("event_timestamp"),
        [
            (utc_time("10:00"),),
            (utc_time("10:00:00.000001"),),
            (utc_time("10:00", day=365),),
        ],
    )


def test_late_click_merges_two_sessions_across_midnight(job):
    ingest = job("user_sessions")
    next_session_start = utc_time("01:00:00.000001", day=1)
    assert (
        ingest(
            make_click(1, utc_time("23:30"), CART),
            make_click(2, utc_time("00:30", day=1), CHECKOUT),
            make_click(3, next_session_start),
        ).count()
        == 3
    )
    assert_rows(
        ingest(make_click(4, utc_time("00:00", day=1))),
        [
            ("user1", utc_time("23:30"), utc_time("00:30", day=1), 3, 1, 1),
            ("user1", next_session_start, next_session_start, 1, 0, 0),
        ],
    )


def test_session_extended_to_previous_day_leaves_no_stale_row(job):
    ingest = job("user_sessions")
    ingest(make_click(1, utc_time("00:10", day=1)))
    assert_rows(
        ingest(make_click(2, utc_time("23:50"))),
        [("user1", utc_time("23:50"), utc_time("00:10", day=1), 2, 0, 0)],
    )


def test_carts_match_checkouts_regardless_of_arrival_order(job):
    ingest = job("cart_outcomes")
    checkout_at = utc_time("00:20", day=1)
    initial_outcomes = ingest(
        make_click(1, utc_time("23:50"), CART),
        make_click(2, utc_time("23:49:59"), CART),
        make_click(3, utc_time("12:30"), CHECKOUT),
    )
    assert_rows(
        initial_outcomes.select("record_id", "abandoned"), [(1, True), (2, True)]
    )
    outcomes = ingest(
        make_click(4, checkout_at, CHECKOUT),
        make_click(5, utc_time("12:00"), CART),
        make_click(6, utc_time("12:30"), CART),
    )
    assert_rows(
        outcomes.select("record_id", "checkout_at", "abandoned"),
        [
            (1, checkout_at, False),
            (2, None, True),
            (5, utc_time("12:30"), False),
            (6, None, True),
        ],
    )


def test_cart_keeps_matched_checkout_unless_earlier_one_arrives(job):
    ingest = job("cart_outcomes")
    ingest(
        *[
            make_click(1, utc_time("10:29"), CART),
            make_click(2, utc_time("10:58"), CHECKOUT),
        ],
        *[
            make_click(3, utc_time("12:00"), CART),
            make_click(4, utc_time("12:20"), CHECKOUT),
        ],
    )
    outcomes = ingest(
        make_click(5, utc_time("09:30"), CHECKOUT),
        make_click(6, utc_time("12:10"), CHECKOUT),
    )
    assert_rows(
        outcomes.select("record_id", "checkout_at"),
        [(1, utc_time("10:58")), (3, utc_time("12:10"))],
    )


def test_late_checkout_partially_clears_cart_and_preserves_newer_state(job):
    ingest = job("user_state")
    ingest(
        make_click(1, utc_time("10:00"), CART),
        make_click(2, utc_time("12:00"), CART),
        make_click(3, utc_time("12:00"), CART, url=None),
    )
    state = ingest(
        make_click(4, utc_time("10:00"), CHECKOUT),
        make_click(5, utc_time("09:00"), CART),
        make_click(6, utc_time("11:00"), CART),
    )
    assert_rows(
        state, [("user1", 6, utc_time("09:00"), utc_time("12:00"), None, CART, 3)]
    )


def test_new_user_snapshot_applies_only_to_subsequent_clicks(spark, tmp_path, schedule):
    table = FileTable.scratch(spark, totals.COUNTRY_ACTIONS)
    input_dir = tmp_path / "inbox"
    message = (
        0,
        utc_time("10:00"),
        b'{"userid": "user1", "timestamp": "2025-03-03T10:00:00", "action": "checkout"}',
    )
    for countries in (["Mu", "Avalon", None], ["Avalon"], []):
        users = make_df(
            spark,
            {"user_id": "string", "country": "string"},
            [("user1", country) for country in countries],
        )
        add_stream_file(input_dir, MESSAGE_COLUMNS, [message])
        messages = MessageTable(str(input_dir)).stream(spark)
        crash_and_recover(
            lambda: totals.start_country_actions(
                messages, lambda: users, table, schedule
            )
        )
    assert_rows(
        table.read(),
        [(utc_time("10:00"), "Avalon", 2, 0, 2), (utc_time("10:00"), None, 1, 0, 1)],
    )


def test_order_stream_handles_out_of_order_and_redelivered_snapshots(
    spark, tmp_path, schedule
):
    table = FileTable.scratch(spark, totals.KNOWN_ORDERS)
    input_dir = tmp_path / "inbox"
    for day, amount in ((5, 1.0), (3, 9.0), (5, 2.0)):
        rows = [("o", "u", "p", 1, amount), ("x", "u", "p", 1, None)]
        add_stream_file(
            input_dir / f"snapshot_date=2025-03-0{day}", ORDER_COLUMNS, rows
        )
        orders = totals.read_order_stream(spark, str(input_dir))
        crash_and_recover(lambda: totals.start_order_arrivals(orders, table, schedule))
    assert_rows(
        table.read().drop("dates"),
        [("o", "u", "p", 1, 2.0, date(2025, 3, 3), date(2025, 3, 5), 2)],
    )
