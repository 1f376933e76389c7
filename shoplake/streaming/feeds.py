"""Starts and supervises streaming queries.

Each sink has its own feed and checkpoint, so a slow or failing sink does not block the others and can catch up
independently.
"""

import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from shoplake import storage
from shoplake.session import (
    ROCKSDB_STATE_SETTINGS,
    SINGLE_MACHINE_SETTINGS,
    is_single_machine,
    overridden,
)
from shoplake.sinks.base import Refresh
from shoplake.workspace import scratch_path

log = logging.getLogger(__name__)

Writer = Callable[[DataFrame, Refresh], None]

POLL_SECONDS = 1

# Spark counts input rows once per reference to the source in a query plan. Feeds that reference their source more
# than once report an observed `messages` metric under this name.
ARRIVALS = "arrivals"

# A query captures the session config at startup, so starts are serialized to isolate per-feed overrides.
_START_LOCK = threading.Lock()


class FeedFailure(RuntimeError):
    """Raised when one or more feeds terminate with an error."""

    def __init__(self, errors: Mapping[str, StreamingQueryException]):
        super().__init__(f"Failed feeds: {', '.join(errors)}")
        self.errors = dict(errors)


@dataclass(frozen=True)
class Schedule:
    """A feed's checkpoint root, trigger interval and retry policy.

    If `every` is not set, the feed processes all available input and stops. If `retry_after` is set, a failed feed
    restarts after that delay, with no retry limit.
    """

    progress: str
    every: str | None = None
    retry_after: timedelta | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Schedule":
        """Create a schedule that runs until caught up, with a new checkpoint in the shared scratch directory."""
        return cls(scratch_path(spark, "progress"))

    def checkpoint(self, spark: SparkSession, name: str) -> str:
        """Return the current checkpoint directory for the feed `name`."""
        return self._generation_folder(name, self._generation(spark, name))

    def reset(self, spark: SparkSession, name: str) -> None:
        """Create a new checkpoint so the feed `name` starts from the beginning. The old checkpoint is retained."""
        storage.make_folder(
            spark, self._generation_folder(name, self._generation(spark, name) + 1)
        )

    def _generation(self, spark: SparkSession, name: str) -> int:
        folders = storage.list_folder(spark, f"{self.progress}/{name}")
        return max((int(folder) for folder in folders if folder.isdecimal()), default=0)

    def _generation_folder(self, name: str, generation: int) -> str:
        return f"{self.progress}/{name}/{generation}"


class _RefreshFolders:
    """Creates a working directory per micro-batch under the checkpoint, and deletes it after the batch commits."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._checkpoint = checkpoint
        self._made: dict[int, storage.ManagedFolder] = {}

    def begin(self, batch_id: int) -> Refresh:
        self.remove_committed()
        path = f"{self._checkpoint}/refreshes/{batch_id}"
        if not storage.exists(self._spark, path):
            self._made[batch_id] = storage.ManagedFolder(self._spark, path)
        return Refresh(self._spark, batch_id, path)

    def remove_committed(self) -> None:
        for batch_id in list(self._made):
            if storage.exists(self._spark, f"{self._checkpoint}/commits/{batch_id}"):
                self._made.pop(batch_id).remove()


class RefreshMetrics:
    """Tracks a run's metrics: `totals` across all micro-batches, plus per-batch values for the most recent ones."""

    RECENT = 1000

    def __init__(self):
        self.totals: Counter[str] = Counter()
        self._recent: dict[int, Mapping[str, float]] = {}

    def record(self, batch_id: int, **metrics: float) -> None:
        """Record a micro-batch's metrics. A retried batch replaces its earlier values."""
        self.totals.subtract(self.of(batch_id))
        self.totals.update(metrics)
        self._recent[batch_id] = metrics
        self._recent.pop(batch_id - self.RECENT, None)

    def of(self, batch_id: int) -> Mapping[str, float]:
        """Return the metrics for a recent micro-batch."""
        return self._recent.get(batch_id, {})


class Feed:
    """A checkpointed streaming query that starts on construction.

    Set `state_grows` for unbounded state, which is kept in RocksDB unless the session configures a state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        schedule: Schedule,
        folders: _RefreshFolders | None = None,
        ledger: RefreshMetrics | None = None,
        state_grows: bool = False,
    ):
        self.name = name
        self.ledger = ledger or RefreshMetrics()
        self._state_grows = state_grows
        self._spark = spark
        self._writer = writer
        self._schedule = schedule
        self._folders = folders
        self._last_reported = -1
        self._retry_at: float | None = None
        self.query = self._start()

    def _start(self) -> StreamingQuery:
        trigger = (
            {"processingTime": self._schedule.every}
            if self._schedule.every
            else {"availableNow": True}
        )
        checkpoint = self._schedule.checkpoint(self._spark, self.name)
        with _START_LOCK, overridden(
            self._spark, _stream_defaults(self._spark, self._state_grows)
        ):
            return self._writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def has_ended(self) -> bool:
        """Wait about a second for termination. Failures are logged, and re-raised unless retries are enabled."""
        if self._retry_at is not None:
            time.sleep(POLL_SECONDS)
            if time.monotonic() >= self._retry_at:
                self.query, self._retry_at = self._start(), None
            return False
        try:
            return self.query.awaitTermination(POLL_SECONDS)
        except StreamingQueryException as error:
            log.error("Feed %s failed: %s", self.name, error)
            if self._schedule.retry_after is None:
                raise
            self._retry_at = (
                time.monotonic() + self._schedule.retry_after.total_seconds()
            )
            return False

    def refreshes(self) -> list[StreamingQueryProgress]:
        """Return Spark's progress reports for this run's recently completed micro-batches."""
        return [
            progress
            for progress in self.query.recentProgress
            if "addBatch" in progress.durationMs
        ]

    def new_refreshes(self) -> list[StreamingQueryProgress]:
        """Return progress reports for the micro-batches completed since the last call."""
        last_progress = self.query.lastProgress
        if last_progress is None or last_progress.batchId <= self._last_reported:
            return []
        new_progress = [
            progress
            for progress in self.refreshes()
            if progress.batchId > self._last_reported
        ]
        if new_progress:
            self._last_reported = new_progress[-1].batchId
        return new_progress

    def late_drops(self) -> int | None:
        """Return the number of late messages dropped in this run, or None if the feed has not counted them."""
        return self.ledger.totals.get("late")

    def stop(self) -> None:
        """Stop the query. An uncommitted micro-batch is reprocessed on restart."""
        self.query.stop()
        if self._folders:
            self._folders.remove_committed()


def start_feed(
    name: str, df: DataFrame, write_batch: Writer, schedule: Schedule, **options
) -> Feed:
    """Start a feed that calls `write_batch` with each micro-batch's new or updated rows. Pass `options` to `Feed`."""
    spark = df.sparkSession
    folders = _RefreshFolders(spark, schedule.checkpoint(spark, name))
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, folders.begin(batch_id))
    )
    return Feed(spark, name, writer, schedule, folders, **options)


def _stream_defaults(spark: SparkSession, state_grows: bool) -> dict[str, str]:
    """Return the default streaming settings, excluding any already set on the session."""
    defaults = dict(ROCKSDB_STATE_SETTINGS if state_grows else {})
    if is_single_machine(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults |= SINGLE_MACHINE_SETTINGS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def supervise(*feeds: Feed, watch: Callable[[Feed], None] | None = None) -> None:
    """Wait for all feeds to terminate, then raise `FeedFailure` if any failed.

    Failures are logged as soon as they are detected, while the other feeds keep running. `watch` is called with each
    feed about once a second, and once more after it terminates.
    """
    running, errors = list(feeds), {}
    try:
        while running:
            feed = running.pop(0)
            try:
                if not feed.has_ended():
                    running.append(feed)
            except StreamingQueryException as error:
                errors[feed.name] = error
            if watch:
                watch(feed)
    finally:
        for feed in feeds:
            feed.stop()
    if errors:
        raise FeedFailure(errors) from next(iter(errors.values()))
