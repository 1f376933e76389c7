"""Records health metrics for each feed and flags stalled feeds."""

import json
import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import TableSpec, to_ddl
from shoplake.sinks.files import FileTable
from shoplake.sources.messages import KafkaTopic, MessageStore
from shoplake.streaming.feeds import ARRIVALS, Feed

log = logging.getLogger(__name__)

STALL_TIMEOUT = timedelta(minutes=5)
WRITE_INTERVAL = timedelta(minutes=10)

STREAM_HEALTH = TableSpec(
    "stream_health",
    {
        "target": "string",
        "refresh_no": "bigint",
        "recorded_at": "timestamp",
        "input_rows": "bigint",
        "input_rows_per_second": "double",
        "consumed_rows": "bigint",
        "backlog_rows": "bigint",
        "late_rows": "bigint",
        "state_rows": "bigint",
        "state_bytes": "bigint",
        "write_seconds": "double",
        "stalled": "boolean",
    },
)


def sum_offsets(offsets_json: str) -> int:
    """Sum JSON-encoded Kafka offsets across topics and partitions to count the messages that precede them."""
    return sum(
        sum(partitions.values()) for partitions in json.loads(offsets_json).values()
    )


@dataclass
class _FeedProgress:
    refresh_no: int = -1
    consumed_rows: int = 0
    heard_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    failed_run: str | None = None


class HealthMonitor:
    """A `watch` callback for `supervise` that writes `STREAM_HEALTH` rows to `path`.

    Records one row per completed micro-batch, and a `stalled` row when a feed fails or makes no progress for
    `stall_timeout` despite a backlog. Rows are buffered and flushed every `WRITE_INTERVAL`, or immediately when a
    feed stalls or terminates.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: MessageStore,
        path: str,
        stall_timeout: timedelta = STALL_TIMEOUT,
    ):
        self._spark = spark
        self._source = source
        self._table = FileTable(spark, STREAM_HEALTH, path)
        self._stall_after = stall_timeout
        self._published, self._counted_files = 0, set()
        self._unwritten: list[dict] = []
        latest_position = F.max_by(
            F.struct("refresh_no", "consumed_rows"), "recorded_at"
        )
        saved_positions = (
            self.read()
            .filter("NOT stalled")
            .groupBy("target")
            .agg(latest_position)
            .collect()
        )
        self._positions = {
            target: _FeedProgress(*position) for target, position in saved_positions
        }

    def read(self) -> DataFrame:
        """Flush buffered rows and return all health records."""
        self._write()
        return self._table.read()

    def __call__(self, feed: Feed) -> None:
        position = self._positions.setdefault(feed.name, _FeedProgress())
        for progress in feed.new_refreshes():
            metrics = feed.ledger.of(progress.batchId)
            message_count = progress.observedMetrics.get(
                ARRIVALS, {"messages": progress.numInputRows}
            )["messages"]
            rate = progress.inputRowsPerSecond or progress.processedRowsPerSecond
            self._advance(position, progress, message_count)
            self._record(
                target=feed.name,
                refresh_no=progress.batchId,
                input_rows=message_count,
                input_rows_per_second=rate
                * message_count
                / max(progress.numInputRows, 1),
                consumed_rows=position.consumed_rows,
                backlog_rows=self._backlog(position),
                late_rows=metrics.get("late"),
                state_rows=sum(state.numRowsTotal for state in progress.stateOperators),
                state_bytes=sum(
                    state.memoryUsedBytes for state in progress.stateOperators
                ),
                write_seconds=metrics.get("write_seconds"),
                stalled=False,
            )

        # Record each failure only once, no matter how long the feed waits to retry.
        is_new_failure = (
            feed.query.exception() is not None
            and position.failed_run != feed.query.runId
        )
        if is_new_failure:
            position.failed_run = feed.query.runId
        if is_new_failure or datetime.now(UTC) - position.heard_at > self._stall_after:
            position.heard_at = datetime.now(UTC)
            backlog = self._backlog(position)
            if is_new_failure or backlog:
                log.warning(
                    "Feed %s has stalled with %d messages waiting", feed.name, backlog
                )
                self._record(
                    target=feed.name,
                    refresh_no=position.refresh_no + 1,
                    consumed_rows=position.consumed_rows,
                    backlog_rows=backlog,
                    stalled=True,
                )
                self._write()
        is_flush_due = (
            self._unwritten
            and datetime.now(UTC) - self._unwritten[0]["recorded_at"] >= WRITE_INTERVAL
        )
        if is_flush_due or not feed.query.isActive:
            self._write()

    def _advance(self, position: _FeedProgress, progress, message_count: int) -> None:
        position.refresh_no, position.heard_at = progress.batchId, datetime.now(UTC)
        if isinstance(self._source, KafkaTopic):
            position.consumed_rows = sum_offsets(progress.sources[0].endOffset)
            self._published = max(
                self._published, sum_offsets(progress.sources[0].latestOffset or "{}")
            )
        else:
            position.consumed_rows = message_count + (
                position.consumed_rows if progress.batchId else 0
            )

    def _backlog(self, position: _FeedProgress) -> int:
        """Return the unconsumed message count. Kafka sources use reported offsets; file sources scan only new files."""
        if not isinstance(self._source, KafkaTopic):
            if (
                new_files := set(self._source.read(self._spark).inputFiles())
                - self._counted_files
            ):
                self._published += self._source.count_in(self._spark, new_files)
                self._counted_files |= new_files
        return max(self._published - position.consumed_rows, 0)

    def _record(self, **values) -> None:
        self._unwritten.append({**values, "recorded_at": datetime.now(UTC)})

    def _write(self) -> None:
        if self._unwritten:
            rows_json = json.dumps(self._unwritten, default=datetime.isoformat)
            rows = F.inline(
                F.from_json(
                    F.lit(rows_json), f"array<struct<{to_ddl(STREAM_HEALTH.columns)}>>"
                )
            )
            self._table.insert(self._spark.range(1, numPartitions=1).select(rows))
            self._unwritten = []
