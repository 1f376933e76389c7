"""Auxiliary feeds that maintain their own tables alongside the page-view fact table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import TableSpec
from shoplake.sinks.files import FileTable
from shoplake.sinks.journal import JournalTable
from shoplake.streaming import counts, visitors
from shoplake.streaming.feeds import Feed


class SideFeed(NamedTuple):
    """A feed's `start(df, *tables, schedule)` function and table specs. Journaled tables precede plain ones.

    `result(*tables)` reads the feed's output, which defaults to the first table.
    """

    start: Callable[..., Feed]
    journaled: Sequence[TableSpec] = ()
    plain: Sequence[TableSpec] = ()
    result: Callable[..., DataFrame] = lambda first_table, *_: first_table.read()

    def tables(
        self, spark: SparkSession, base_dir: str
    ) -> list[JournalTable | FileTable]:
        """Return the feed's tables, each located at `<base_dir>/<table name>`."""
        groups = (JournalTable, self.journaled), (FileTable, self.plain)
        return [
            table_cls(spark, spec, f"{base_dir}/{spec.name}")
            for table_cls, specs in groups
            for spec in specs
        ]


# Feeds that consume raw messages.
COUNT_FEEDS = {
    "action_counts": SideFeed(counts.start_action_counts, plain=[counts.ACTION_COUNTS]),
    "sliding_page_views": SideFeed(
        counts.start_sliding_page_views, plain=[counts.SLIDING_PAGE_VIEWS]
    ),
    "hourly_visitors": SideFeed(
        counts.start_hourly_visitors, plain=[counts.HOURLY_VISITORS]
    ),
}

# Feeds that consume parsed clicks with a unique record ID.
VISITOR_FEEDS = {
    "unique_clicks": SideFeed(
        visitors.start_unique_clicks, plain=[visitors.UNIQUE_CLICKS]
    ),
    "user_sessions": SideFeed(visitors.start_sessions, [visitors.USER_SESSIONS]),
    "cart_outcomes": SideFeed(
        visitors.start_cart_outcomes, [visitors.CART_OUTCOMES], [visitors.CHECKOUTS]
    ),
    "user_state": SideFeed(
        visitors.start_user_state,
        [visitors.USER_STATE, visitors.CLOSED_CARTS],
        [visitors.CART_ADDITIONS],
        visitors.current_user_states,
    ),
}
