"""Materializes intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from shoplake import storage
from shoplake.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame under a label and reads it back, like `materialize`.
Materializer = Callable[[DataFrame, str], DataFrame]

_run_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    sc = spark.sparkContext
    if sc not in _run_folders:
        folder = storage.ManagedFolder(
            spark, f"{shared_folder(spark)}/shoplake-{uuid.uuid4().hex}"
        )
        folder.remove_at_exit()
        _run_folders[sc] = folder.path
    return f"{_run_folders[sc]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str, split_by: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, enables downstream column pruning, and gives the planner accurate size
    statistics, so that the result is broadcast only if it really is small. If `split_by` is given, the
    table is partitioned by that column to allow partition pruning.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, label), split_by)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return the result along with the value of the aggregate `metric`."""
    materialized_df = materialize(rows, label)
    return materialized_df, materialized_df.agg(metric).first()[0]


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted when the `with` block exits."""
    folder = storage.ManagedFolder(spark, scratch_path(spark, "temporary"))
    try:
        yield lambda rows, label: _write_and_read_back(rows, f"{folder.path}/{label}")
    finally:
        folder.remove()


def make_rolling_materializer(spark: SparkSession) -> Materializer:
    """Return a materializer for iterative jobs that deletes the previous table once the next one is fully written."""
    folders: list[storage.ManagedFolder] = []

    def materialize_next(rows: DataFrame, label: str) -> DataFrame:
        folders.append(storage.ManagedFolder(spark, scratch_path(spark, "rolling")))
        materialized_df = _write_and_read_back(rows, f"{folders[-1].path}/{label}")
        while len(folders) > 1:
            folders.pop(0).remove()
        return materialized_df

    return materialize_next


def _write_and_read_back(
    rows: DataFrame, path: str, split_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))
