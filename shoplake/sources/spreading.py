"""Repartitions input so that expensive per-row work, such as parsing, is not limited to a few tasks."""

from pyspark.sql import DataFrame

from shoplake import storage

ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 256 * 1024


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if its Parquet source at `path` has so few row groups that most cores would be idle.

    Each row group is read by a single task. Input with enough row groups is not shuffled. The data is unchanged.
    """
    file_count, size_bytes = storage.get_file_count_and_size(df.sparkSession, path)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(num_tasks)
        if num_tasks >= 2 * max(file_count, size_bytes // ROW_GROUP_BYTES, 1)
        else df
    )
