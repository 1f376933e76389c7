"""Replays stored tables as job input: incremental stream deliveries and daily drop folders."""

import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.functions.text import replace_line_breaks
from shoplake.functions.times import HOUR, floor_time
from shoplake.sources.lake import day_folder
from shoplake.workspace import scratch_path

log = logging.getLogger(__name__)


class Replay:
    """Replays rows unchanged into a file stream, one delivery at a time.

    `delivery_label` assigns each row to a delivery, and the labels must sort in delivery order. The rows are written
    once; releasing a delivery moves its partition directory, `<partition_column>=<label>`, into `inbox`.
    """

    def __init__(
        self, df: DataFrame, delivery_label: Column, partition_column: str = "delivery"
    ):
        self._spark = df.sparkSession
        root = scratch_path(self._spark, "replay")
        self.inbox = f"{root}/inbox"
        self._store = f"{root}/waiting"
        storage.make_folder(self._spark, self.inbox)
        df.withColumn(partition_column, delivery_label).write.parquet(
            self._store, partitionBy=partition_column
        )
        partition_dirs = [
            name
            for name in storage.list_folder(self._spark, self._store)
            if "=" in name
        ]
        self._waiting = {name.partition("=")[2]: name for name in partition_dirs}

    def release(self, label: str) -> None:
        """Move the partition with this label into `inbox`, if it is pending."""
        if partition_dir := self._waiting.pop(label, None):
            storage.move(
                self._spark,
                f"{self._store}/{partition_dir}",
                f"{self.inbox}/{partition_dir}",
            )

    def deliveries(self) -> Iterator[str]:
        """Release each pending delivery in order and yield its label."""
        for label in sorted(self._waiting):
            self.release(label)
            yield label


EARLIER, LAST_HOUR = "earlier", "last-hour"
HOUR_LABEL_FORMAT = "yyyy-MM-dd-HH"


def replay_hourly(messages: DataFrame) -> Replay:
    """Create a replay with one delivery per hour of `received_at`."""
    return Replay(messages, F.date_format("received_at", HOUR_LABEL_FORMAT))


def replay_split_at_last_hour(messages: DataFrame) -> Replay:
    """Split messages into two deliveries: `LAST_HOUR` for the latest message's clock hour, `EARLIER` for the rest."""
    hour = F.unix_micros(floor_time("received_at", HOUR))
    last_hour = messages.agg(F.max(hour)).first()[0]
    return Replay(
        messages, F.when(hour < F.lit(last_hour), EARLIER).otherwise(LAST_HOUR)
    )


def replay_in_spans(df: DataFrame, time_column: str, num_spans: int = 3) -> Replay:
    """Create a replay whose deliveries cover equal-width ranges of `time_column`."""
    micros = F.unix_micros(time_column)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).fillna(0).first()
    span_index = F.floor(
        (micros - min_micros) / (max_micros - min_micros + 1) * num_spans
    )
    return Replay(df, F.lpad(span_index.cast("string"), len(str(num_spans)), "0"))


def restore_files(lines: DataFrame, root: str) -> dict[date, str]:
    """Rebuild the files in `export_lines` and return each date's `<root>/YYYY/MM/DD` directory.

    All files are written in one pass, each as a directory of part files in line order, so large files are written
    in parallel. File names that would escape their date's directory are skipped.
    """
    spark = lines.sparkSession
    staging_dir = scratch_path(spark, "pieces")
    keyed_df = lines.withColumn("file_key", F.md5("file_name"))
    sorted_df = keyed_df.orderBy("upload_date", "file_key", "line_id")
    text_df = sorted_df.select(
        "upload_date", "file_key", replace_line_breaks(F.col("line_text")).alias("line")
    )
    text_df.write.partitionBy("upload_date", "file_key").text(staging_dir)

    dirs_by_date = {}
    for day, name, file_key in sorted(
        keyed_df.select("upload_date", "file_name", "file_key").distinct().collect()
    ):
        dirs_by_date[day] = day_folder(root, day)
        if {"", ".", ".."} & set(name.split("/")):
            log.warning("%r is not a path inside the folder of %s", name, day)
            continue
        destination = f"{dirs_by_date[day]}/{storage.escape_file_name(name)}"
        storage.move(
            spark, f"{staging_dir}/upload_date={day}/file_key={file_key}", destination
        )
    return dirs_by_date
