"""Tests that visitor feeds produce the same tables regardless of micro-batch boundaries and arrival order."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shoplake.sinks.journal import JournalTable
from shoplake.sources.raw_tables import read_table
from shoplake.sources.replay import Replay
from shoplake.sql_definitions import load_definition
from shoplake.streaming.feeds import supervise
from shoplake.streaming.side_feeds import VISITOR_FEEDS
from shoplake.streaming.visitors import read_archived_click_stream
from tests.support import assert_matches_sql, collect_arrow

DEFINITIONS = {
    "user_sessions": "user_sessions_stream",
    "cart_outcomes": "abandoned_carts_stream",
    "user_state": "user_state_stream",
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_feed_matches_sql_with_out_of_order_batches_and_compaction(
    spark, shops, tmp_path, schedule, name
):
    feed = VISITOR_FEEDS[name]
    tables = [
        replace(table, compact_every=3) if isinstance(table, JournalTable) else table
        for table in feed.tables(spark, str(tmp_path))
    ]
    replay = Replay(
        read_table(spark, shops["odd"], "click_history"),
        F.pmod(F.xxhash64("record_id"), 6),
    )
    for _ in replay.deliveries():
        supervise(
            feed.start(
                read_archived_click_stream(spark, replay.inbox), *tables, schedule
            )
        )
    result = collect_arrow(feed.result(*tables))
    assert_matches_sql(result, shops["odd"], load_definition(DEFINITIONS[name]))
