"""Stores for raw click messages. All expose the schema (message_id, received_at, payload)."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.schemas import MESSAGE_COLUMNS, to_ddl
from shoplake.sources.spreading import repartition_for_parallelism


class MessageStore(Protocol):
    """Interface for a message topic or a file-based substitute."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a batch DataFrame of the currently available messages."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's `payload` as a message without a key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options`, such as `maxOffsetsPerTrigger`, are passed to Spark's Kafka connector.

    Offset ranges are split across all cores, so a topic with few or skewed partitions is still parsed in parallel.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. The ID has the partition in its high bits and the offset in the low 48."""
        message_id = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col(
            "offset"
        )
        return records_df.select(message_id, "timestamp", "value").toDF(
            *MESSAGE_COLUMNS
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.readStream.format("kafka")
            .options(**self.reader_options(spark))
            .load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka").options(**self.reader_options(spark)).load()
        )

    def publish(self, payloads_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        payloads_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        ).options(**options).save()


def _to_stream_glob(path: str) -> str:
    """Build a glob that matches only `path`, which lets Spark stream a single file like a directory."""
    parent, separator, name = storage.escape_glob(path.rstrip("/")).rpartition("/")
    return parent + separator + "{" + name.replace(",", r"\,") + "}"


def _uris_to_paths(uris: Iterable[str]) -> list[str]:
    return [storage.escape_glob(unquote(uri)) for uri in uris]


@dataclass(frozen=True)
class MessageTable:
    """Messages stored in a Parquet file or directory, preserving arrival timestamps and undecodable bytes.

    `options`, such as `maxFilesPerTrigger`, are passed to Spark's file source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _load(self, reader) -> DataFrame:
        reader = reader.schema(to_ddl(MESSAGE_COLUMNS)).options(
            recursiveFileLookup="true", **self.options
        )
        return repartition_for_parallelism(
            reader.parquet(_to_stream_glob(self.path)), self.path
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def count_in(self, spark: SparkSession, files: Iterable[str]) -> int:
        """Count the messages in a subset of `inputFiles`, using the Parquet footers."""
        return (
            spark.read.schema(to_ddl(MESSAGE_COLUMNS))
            .parquet(*_uris_to_paths(files))
            .count()
        )

    def publish(self, payloads_df: DataFrame) -> None:
        spark = payloads_df.sparkSession
        last_id = (
            self.read(spark).agg(F.max("message_id")).first()[0]
            if storage.exists(spark, self.path)
            else None
        )
        next_id = F.monotonically_increasing_id() + (last_id or 0) + 1
        messages_df = payloads_df.select(
            next_id, F.current_timestamp(), F.col("payload").cast("binary")
        )
        messages_df.toDF(*MESSAGE_COLUMNS).write.parquet(self.path, mode="append")


@dataclass(frozen=True)
class JsonLinesFolder:
    """Text files with one message per line. `message_id` is null and `received_at` is the file modification time."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _load(self, reader) -> DataFrame:
        lines_df = reader.options(recursiveFileLookup="true", **self.options).text(
            _to_stream_glob(self.path)
        )
        columns = [
            F.lit(None).cast("bigint"),
            "_metadata.file_modification_time",
            F.col("value").cast("binary"),
        ]
        return lines_df.select(*columns).toDF(*MESSAGE_COLUMNS)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def count_in(self, spark: SparkSession, files: Iterable[str]) -> int:
        """Count the messages in a subset of `inputFiles`."""
        return spark.read.text(_uris_to_paths(files)).count()

    def publish(self, payloads_df: DataFrame) -> None:
        payloads_df.select(F.col("payload").cast("string")).write.mode("append").text(
            self.path
        )
