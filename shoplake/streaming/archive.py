"""Streams that persist every message: the raw archive, and routing into valid messages and dead letters.

Each is a single query writing to Spark's file sink, whose commit log provides exactly-once semantics. Valid and
invalid messages are partitions of one table, so the topic is read once and their counts always reconcile.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.operators.clicks import parse_clicks, rejection_reason
from shoplake.schemas import CLICK_COLUMNS, MESSAGE_COLUMNS, to_ddl
from shoplake.sources.lake import (
    ARCHIVE_PARTITION_COLUMNS,
    archive_folder,
    to_archive_lines,
)
from shoplake.streaming.feeds import Feed, Schedule

# Archive files roll over at this record count or after this interval.
RECORD_LIMIT = 50
TIME_LIMIT = "60 seconds"

# Record limit for high-volume topics and backlogs, where the default would create too many small files.
BULK_RECORD_LIMIT = 1_000_000

_ROUTED_MESSAGE_COLUMNS = {
    **MESSAGE_COLUMNS,
    **CLICK_COLUMNS,
    "reason": "string",
    "status": "string",
    "day": "date",
}


def start_archive(
    messages: DataFrame,
    lake_root: str,
    schedule: Schedule,
    record_limit: int = RECORD_LIMIT,
) -> Feed:
    """Archive messages, partitioned by arrival date. The trigger interval is also the file rollover interval.

    Nothing is buffered between micro-batches: an interrupted batch is reread from the topic on restart.
    """
    writer = (
        to_archive_lines(messages)
        .writeStream.format("text")
        .partitionBy(*ARCHIVE_PARTITION_COLUMNS)
    )
    writer = writer.options(
        path=archive_folder(lake_root), maxRecordsPerFile=record_limit
    )
    return Feed(messages.sparkSession, "archive", writer, schedule)


def start_message_routing(messages: DataFrame, path: str, schedule: Schedule) -> Feed:
    """Write valid messages as typed rows, and invalid ones as dead letters with raw payload and rejection reason."""
    is_valid = F.isnull("reason")
    routed_df = (
        parse_clicks(messages)
        .withColumn("reason", rejection_reason())
        .withColumns(
            {
                "payload": F.when(~is_valid, F.col("payload")),
                "status": F.when(is_valid, "accepted").otherwise("dead"),
                "day": F.to_date("received_at"),
            }
        )
        .select(*_ROUTED_MESSAGE_COLUMNS)
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("status", "day")
        .option("path", path)
    )
    return Feed(messages.sparkSession, "message_sorting", writer, schedule)


def _read_routed_messages(spark: SparkSession, path: str, status: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(_ROUTED_MESSAGE_COLUMNS))
        .parquet(storage.escape_glob(path))
        .filter(F.col("status") == status)
    )


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid messages written by `start_message_routing`."""
    return _read_routed_messages(spark, path, "accepted").select(
        "message_id", "received_at", *CLICK_COLUMNS
    )


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected messages written by `start_message_routing`."""
    return _read_routed_messages(spark, path, "dead").select(*MESSAGE_COLUMNS, "reason")
