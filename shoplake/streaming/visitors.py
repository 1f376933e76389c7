"""Clickstream jobs for event deduplication, sessionization, cart outcomes and per-user state.

These jobs accept arbitrarily late clicks. Time-based state is stored in hourly partitioned tables, from which a
micro-batch reads only the time ranges its clicks can affect. Per-user state is stored in RocksDB. The cost of a
micro-batch therefore scales with the data it changes rather than with the total data stored.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.functions.times import floor_time
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.clicks import parse_clicks
from shoplake.operators.joins import skew_lookup_join, null_safe_semi_join
from shoplake.operators.ordered import asof_join
from shoplake.operators.sessions import (
    CLICK_ORDER,
    SESSION_GAP,
    merge_partial_sessions,
    assign_session_numbers,
    aggregate_partial_sessions,
)
from shoplake.operators.versions import compute_change_set
from shoplake.schemas import (
    ADD_TO_CART,
    CHECKOUT,
    CLICK_COLUMNS,
    Partitioning,
    TableSpec,
    to_ddl,
)
from shoplake.session import CONCURRENT_WRITER_SETTINGS, overridden, run_concurrently
from shoplake.sinks.base import Refresh
from shoplake.sinks.files import COMPACTION_THRESHOLD, FileTable
from shoplake.sinks.journal import JournalTable
from shoplake.sources.raw_tables import RAW_TABLES
from shoplake.streaming.feeds import Feed, Schedule, start_feed
from shoplake.streaming.reach import Reach
from shoplake.streaming.totals import ACTIVITY_COUNTS, count_activity, sum_activity

CHECKOUT_WINDOW = timedelta(minutes=30)

UNIQUE_CLICKS = TableSpec(
    "unique_clicks",
    CLICK_COLUMNS,
    key=tuple(CLICK_COLUMNS),
    partitioning=Partitioning.by_hour("event_timestamp"),
)

# Sessions are partitioned by end hour. The few that exceed this duration share one partition, which
# bounds how far ahead the scan for a late click's session has to look.
_LONG_SESSION_HOURS = 12
USER_SESSIONS = TableSpec(
    "user_sessions",
    {
        "userid": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        **ACTIVITY_COUNTS,
    },
    key=("userid", "session_start", "session_end"),
    partitioning=Partitioning(
        "hour",
        f"IF(session_end > session_start + INTERVAL {_LONG_SESSION_HOURS} HOURS,"
        " 'long', date_format(session_end, 'yyyy-MM-dd-HH'))",
    ),
)

CART_OUTCOMES = TableSpec(
    "cart_outcomes",
    {
        "record_id": "bigint",
        "userid": "string",
        "url": "string",
        "cart_at": "timestamp",
        "checkout_at": "timestamp",
        "abandoned": "boolean",
    },
    key=("record_id",),
    partitioning=Partitioning.by_hour("cart_at"),
)
CHECKOUTS = TableSpec(
    "checkouts",
    {"record_id": "bigint", "userid": "string", "event_timestamp": "timestamp"},
    partitioning=Partitioning.by_hour("event_timestamp"),
)

USER_STATE = TableSpec(
    "user_state",
    {
        "userid": "string",
        "event_count": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "last_url": "string",
        "last_action": "string",
        "cart_count": "bigint",
    },
    key=("userid",),
)
CLOSED_CARTS = TableSpec(
    "closed_carts", {"userid": "string", "closed_count": "bigint"}, key=("userid",)
)
CART_ADDITIONS = replace(CHECKOUTS, name="cart_additions")


def read_archived_click_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Parquet files with the `click_history` schema from `folder` and its subdirectories."""
    reader = spark.readStream.schema(to_ddl(RAW_TABLES["click_history"])).option(
        "recursiveFileLookup", "true"
    )
    return reader.parquet(storage.escape_glob(folder))


def to_click_records(messages: DataFrame) -> DataFrame:
    """Parse raw messages into the `click_history` schema, so that these jobs can also consume a topic."""
    return (
        parse_clicks(messages)
        .select("message_id", "received_at", *CLICK_COLUMNS)
        .toDF(*RAW_TABLES["click_history"])
    )


def _compact_periodically(
    table: FileTable, scan_range: Reach, refresh: Refresh
) -> None:
    """Compact small files in the partitions of `scan_range` every `COMPACTION_THRESHOLD` micro-batches."""
    if (refresh.number + 1) % COMPACTION_THRESHOLD == 0:
        table.consolidate(scan_range.hours)


def start_unique_clicks(
    clicks: DataFrame, table: FileTable, schedule: Schedule
) -> Feed:
    """Start the feed that deduplicates events into `UNIQUE_CLICKS`, however late a duplicate arrives.

    Duplicates match on all five click columns. The event ID alone is not unique, because producers reset their
    counters. A duplicate therefore lands in its original's partition, so events in a new partition need no lookup.
    """
    event_time = F.col("event_timestamp")
    in_new_hour = F.col("in_new_hour")

    def write_batch(batch_df: DataFrame, refresh: Refresh) -> None:
        flagged_df = batch_df.distinct().withColumn(
            "in_new_hour", table.opens_partition()
        )
        # Spark gives each streaming query its own session, so these settings do not affect other jobs.
        with overridden(batch_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            events = refresh.store(flagged_df, "events", split_by="in_new_hour")
        scan_range = Reach.of(events.filter(~in_new_hour), event_time, event_time)
        table.insert_missing(
            events,
            scan_range.hours,
            scan_range.touches("event_timestamp"),
            is_new=in_new_hour,
        )
        _compact_periodically(table, scan_range, refresh)

    return start_feed(
        table.spec.name,
        filter_not_null(clicks, "event_timestamp").select(*CLICK_COLUMNS),
        write_batch,
        schedule,
    )


def start_sessions(clicks: DataFrame, table: JournalTable, schedule: Schedule) -> Feed:
    """Start the feed that maintains `USER_SESSIONS`. A late click may extend an existing session or merge two."""
    earliest = F.col("session_start") - SESSION_GAP
    latest = F.col("session_end") + SESSION_GAP

    def write_batch(batch_df: DataFrame, refresh: Refresh) -> None:
        partial_sessions = refresh.store(
            aggregate_partial_sessions(batch_df, *count_activity()).drop("slot"),
            "pieces",
        )

        def compute_changes() -> DataFrame:
            scan_range = Reach.of(
                partial_sessions,
                earliest,
                latest,
                beyond=timedelta(hours=_LONG_SESSION_HOURS),
            )
            candidates = table.read(
                scan_range.hours | {"long"},
                scan_range.touches("session_start", "session_end"),
            )
            before = refresh.store(
                null_safe_semi_join(candidates, partial_sessions, ["userid"]), "before"
            )
            after = merge_partial_sessions(
                assign_session_numbers(before.unionByName(partial_sessions)),
                *sum_activity(),
            )
            return compute_change_set(before, after, table.spec.key)

        table.merge(refresh.once("changes", compute_changes), refresh)

    return start_feed(
        table.spec.name,
        clicks.select("userid", "event_timestamp", "action"),
        write_batch,
        schedule,
    )


def start_cart_outcomes(
    clicks: DataFrame, outcomes: JournalTable, checkouts: FileTable, schedule: Schedule
) -> Feed:
    """Start the `CART_OUTCOMES` feed, which matches each cart addition to the first checkout within `CHECKOUT_WINDOW`.

    A cart counts as abandoned until its checkout arrives. `checkouts` (see `CHECKOUTS`) stores checkouts for matching
    against late-arriving carts. A retried micro-batch inserts duplicates there, which does not affect any outcome.
    """
    event_time = F.col("event_timestamp")
    action = F.col("action")

    def write_batch(batch_df: DataFrame, refresh: Refresh) -> None:
        steps = refresh.store(batch_df, "steps")
        scan_range = Reach.of(
            steps, event_time - CHECKOUT_WINDOW, event_time + CHECKOUT_WINDOW
        )

        def compute_changes() -> DataFrame:
            existing_outcomes = outcomes.read(
                scan_range.hours, scan_range.touches("cart_at")
            )
            existing_checkouts = checkouts.read(scan_range.hours).filter(
                scan_range.touches("event_timestamp")
            )
            return _get_changed_outcomes(
                steps, existing_outcomes, existing_checkouts, refresh
            )

        changed_outcomes = refresh.once("outcomes", compute_changes)
        insert_checkouts = partial(checkouts.insert, steps.filter(action == CHECKOUT))
        run_concurrently(
            refresh.spark,
            insert_checkouts,
            partial(outcomes.upsert, changed_outcomes, refresh),
        )
        _compact_periodically(checkouts, scan_range, refresh)

    cart_events = filter_not_null(clicks, "userid", "event_timestamp").filter(
        action.isin(ADD_TO_CART, CHECKOUT)
    )
    return start_feed(
        outcomes.spec.name,
        cart_events.select("userid", "url", "action", *CLICK_ORDER),
        write_batch,
        schedule,
    )


def _get_changed_outcomes(
    steps: DataFrame, outcomes: DataFrame, checkouts: DataFrame, refresh: Refresh
) -> DataFrame:
    """Return outcomes for the new carts in `steps` and for existing carts that gain a first or earlier checkout."""
    event_time = F.col("event_timestamp")
    action = F.col("action")
    bucket = floor_time(event_time, CHECKOUT_WINDOW)
    candidate_buckets = F.explode(
        F.array(bucket - CHECKOUT_WINDOW, bucket, bucket + CHECKOUT_WINDOW)
    )
    affected_keys = steps.select("userid", candidate_buckets.alias("slot")).distinct()

    def union_with_new_events(existing_df: DataFrame, action_name: str) -> DataFrame:
        candidates = skew_lookup_join(
            existing_df.withColumn("slot", bucket),
            affected_keys,
            ["userid", "slot"],
            "left_semi",
        )
        return candidates.unionByName(
            steps.filter(action == action_name), allowMissingColumns=True
        ).select(existing_df.columns)

    carts = union_with_new_events(
        outcomes.withColumnRenamed("cart_at", "event_timestamp"), ADD_TO_CART
    )
    checkout_events = union_with_new_events(checkouts, CHECKOUT)
    matched_df = asof_join(
        carts,
        checkout_events,
        "userid",
        *CLICK_ORDER,
        "after",
        CHECKOUT_WINDOW,
        refresh.store,
    )
    is_new = F.isnull("abandoned")
    earliest_checkout = F.least("checkout_at", "nearest.event_timestamp")
    return matched_df.filter(
        is_new | ~earliest_checkout.eqNullSafe(F.col("checkout_at"))
    ).withColumns(
        {
            "cart_at": event_time,
            "checkout_at": earliest_checkout,
            "abandoned": earliest_checkout.isNull(),
        }
    )


def start_user_state(
    clicks: DataFrame,
    states: JournalTable,
    closed_carts: JournalTable,
    additions: FileTable,
    schedule: Schedule,
) -> Feed:
    """Start the feed that maintains `USER_STATE` and `CLOSED_CARTS`; see `current_user_states`.

    Clicks are pre-aggregated into one small record per user in the state store, so neither table is ever read. A late
    click never overwrites newer values. A late checkout may close any part of a cart, so the individual cart
    additions are also stored in `additions` (`CART_ADDITIONS`).
    """
    event_time = F.col("event_timestamp")
    action = F.col("action")
    valid_df = filter_not_null(clicks, "userid", "event_timestamp")
    cart_at = F.when(action == ADD_TO_CART, event_time)
    last_click = F.max(F.struct(*CLICK_ORDER, "url", "action"))
    users = valid_df.groupBy("userid").agg(
        F.count("*").alias("event_count"),
        F.min(event_time).alias("first_seen"),
        F.max(event_time).alias("last_seen"),
        last_click["url"].alias("last_url"),
        last_click["action"].alias("last_action"),
        F.count(cart_at).alias("cart_count"),
        F.min(cart_at).alias("first_cart"),
        F.max(cart_at).alias("last_cart"),
        F.max(F.when(action == CHECKOUT, event_time)).alias("last_checkout"),
    )
    step = F.struct("userid", "action", *CLICK_ORDER).alias("step")
    combined_df = users.unionByName(
        valid_df.filter(action.isin(ADD_TO_CART, CHECKOUT)).select(step),
        allowMissingColumns=True,
    )

    def write_batch(batch_df: DataFrame, refresh: Refresh) -> None:
        batch_df = refresh.store(batch_df, "arrived")
        changed_users = batch_df.filter("step IS NULL")
        steps = batch_df.filter("step IS NOT NULL").select("step.*")

        def update_closed_carts() -> None:
            additions.insert(steps.filter(action == ADD_TO_CART))
            closed_carts.upsert(
                _count_closed_carts(changed_users, steps, additions, refresh), refresh
            )

        run_concurrently(
            refresh.spark,
            partial(states.upsert, changed_users, refresh),
            update_closed_carts,
        )

    return start_feed(
        states.spec.name, combined_df, write_batch, schedule, state_grows=True
    )


def _count_closed_carts(
    users: DataFrame, steps: DataFrame, additions: FileTable, refresh: Refresh
) -> DataFrame:
    """Count cart additions up to the last checkout, for users whose count the new `steps` may have changed.

    The count is the total minus the open additions, so only additions after that checkout need to be read.
    """
    first_steps = steps.groupBy("userid").agg(
        F.min("event_timestamp").alias("first_step")
    )
    affected = users.join(first_steps, "userid").filter(
        "first_step <= last_checkout AND first_cart <= last_checkout"
    )
    affected = refresh.store(
        affected.select("userid", "cart_count", "last_checkout", "last_cart"),
        "affected",
    )
    scan_range = Reach.of(
        affected.filter("last_checkout < last_cart"),
        F.col("last_checkout"),
        F.col("last_cart"),
    )
    _compact_periodically(additions, scan_range, refresh)
    candidates = (
        additions.read(scan_range.hours)
        .filter(scan_range.touches("event_timestamp"))
        .join(affected, "userid")
    )
    # Deduplicate, because a retried micro-batch inserts its additions again.
    open_additions = (
        candidates.filter("event_timestamp > last_checkout")
        .select("userid", "record_id")
        .distinct()
    )
    counts_df = affected.join(
        open_additions.groupBy("userid").count(), "userid", "left"
    )
    return refresh.store(
        counts_df.withColumn(
            "closed_count", F.col("cart_count") - F.zeroifnull("count")
        ),
        "closed",
    )


def current_user_states(
    states: JournalTable, closed_carts: JournalTable, *_: FileTable
) -> DataFrame:
    """Return each user's state with `open_cart_count`, the number of cart additions since their last checkout."""
    joined_df = states.read().join(closed_carts.read(), "userid", "left")
    open_cart_count = F.col("cart_count") - F.zeroifnull("closed_count")
    return joined_df.withColumn("open_cart_count", open_cart_count).drop(
        "cart_count", "closed_count"
    )
