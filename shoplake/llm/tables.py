"""Helpers for reading corpus tables, locating tokenizer files and materializing intermediate results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.session import overridden, configure_session
from shoplake.sources.raw_tables import table_path
from shoplake.workspace import materialize

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Row limit for broadcasting a table with a few numeric columns: about 100 MB per executor.
MAX_BROADCAST_ROWS = 2_000_000

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `embeddings` or `conversations` table."""
    return configure_session(spark).read.parquet(
        storage.escape_glob(table_path(data_dir, name))
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: TOKENIZER_DIR). Executors do not need access."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return Path(directory, name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and return a scan of it. Its shuffle files are cleaned up immediately."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, label)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of ids and numbers and broadcast it if small enough, to avoid shuffling texts.

    Larger tables fall back to a shuffle join with the same result.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: str) -> DataFrame:
    """Keep one row per id, choosing the greatest value of `order_by`. All rows with a null id are kept.

    Only ids are shuffled to detect duplicates, and a table without duplicates is returned unchanged.
    """
    counts = df.filter(F.col(id_column).isNotNull()).groupBy(id_column).count()
    duplicate_ids = counts.filter("count > 1").select(id_column)
    if not duplicate_ids.count():
        return df
    duplicate_ids = stored(duplicate_ids, "repeated-ids")
    same_id = df[id_column] == duplicate_ids[id_column]
    versions = df.join(duplicate_ids, same_id, "left_semi").select(
        id_column, F.struct("*").alias("version")
    )
    deduped = versions.groupBy(id_column).agg(
        F.max_by("version", F.struct(F.col("version")[order_by])).alias("version")
    )
    return df.join(duplicate_ids, same_id, "left_anti").union(
        deduped.select("version.*")
    )
