"""Raw ingestion: land the daily CSV files in the lake, then archive the click stream there."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.session import run_concurrently
from shoplake.sources.csv_files import read_header, write_header_sidecar
from shoplake.sources.lake import (
    CLICKSTREAM,
    day_folder,
    read_archive,
    read_landed_lines,
)
from shoplake.sources.messages import MessageStore
from shoplake.streaming.archive import RECORD_LIMIT, start_archive
from shoplake.streaming.feeds import Schedule, supervise

log = logging.getLogger(__name__)


def land_file(spark: SparkSession, source: str, destination: str) -> bool:
    """Copy a text file's lines to part files in parallel, overwriting any earlier copy. Return False if it is missing.

    The header is written to a sidecar file, since only one part file starts with it.
    """
    if not storage.exists(spark, source):
        log.warning("Skipping %s, which is missing", source)
        return False
    storage.read_lines(spark, source).write.mode("overwrite").text(destination)
    write_header_sidecar(spark, destination, read_header(spark, source))
    return True


def land_drop_folders(
    spark: SparkSession, drop_folders: Mapping[date, str], lake: str
) -> int:
    """Land the top-level `*.csv` files of each day's drop folder under that day, and return the number landed."""
    copy_tasks = [
        partial(land_file, spark, f"{folder}/{name}", f"{day_folder(lake, day)}/{name}")
        for day, folder in drop_folders.items()
        for name in storage.list_folder(spark, folder)
        if name.endswith(".csv")
    ]
    landed_count = sum(run_concurrently(spark, *copy_tasks))
    log.info("Landed %d files in %s", landed_count, lake)
    return landed_count


def run_ingestion(
    spark: SparkSession,
    drop_folders: Mapping[date, str],
    source: MessageStore,
    lake: str,
    schedule: Schedule,
    record_limit: int = RECORD_LIMIT,
) -> None:
    """Land the files, then archive the stream. A rerun overwrites the files and resumes the stream."""
    land_drop_folders(spark, drop_folders, lake)
    supervise(start_archive(source.stream(spark), lake, schedule, record_limit))


def profile_landed_files(spark: SparkSession, lake: str) -> DataFrame:
    """Count the lines, distinct lines and characters in each landed file."""
    line_counts = (
        read_landed_lines(spark, lake)
        .groupBy("day_prefix", "file_name", "line_text")
        .count()
    )
    return line_counts.groupBy(
        F.concat_ws("/", "day_prefix", "file_name").alias("lake_path")
    ).agg(
        F.sum("count").alias("line_count"),
        F.count("*").alias("distinct_line_count"),
        F.sum(F.col("count") * F.length("line_text")).alias("char_count"),
    )


def build_lake_inventory(spark: SparkSession, lake: str) -> DataFrame:
    """Count stored lines per day and dataset, covering each landed file and the click archive."""
    landed = read_landed_lines(spark, lake).select(
        "day_prefix", F.col("file_name").alias("dataset")
    )
    archived = read_archive(spark, lake).select(
        "day_prefix", F.lit(CLICKSTREAM).alias("dataset")
    )
    return (
        landed.union(archived)
        .groupBy("day_prefix", "dataset")
        .agg(F.count("*").alias("line_count"))
    )
