"""Erases closed accounts from every partition of the lake. Users and clicks are deleted; orders are anonymized."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import Partitioning, TableSpec
from shoplake.session import run_concurrently
from shoplake.sinks.files import FileTable
from shoplake.sources.raw_tables import RAW_TABLES
from shoplake.workspace import materialize, temporary_store


class ErasureIncomplete(RuntimeError):
    """Raised when a requested user id is still present after erasure."""


class Dataset(NamedTuple):
    """A raw table in the lake. Erasure deletes a user's rows, or only nulls the user id if `keeps_rows` is set."""

    name: str
    dated_by: str
    user_column: str
    keeps_rows: bool = False

    def table(self, spark: SparkSession, lake: str) -> FileTable:
        """Return the table at `<lake>/<name>`, partitioned by `lake_date`."""
        columns = {**RAW_TABLES[self.name], "lake_date": "date"}
        spec = TableSpec(
            self.name, columns, partitioning=Partitioning.by_column("lake_date")
        )
        return FileTable(spark, spec, f"{lake}/{self.name}")


DATASETS = (
    Dataset("user_snapshots", "snapshot_date", "user_id"),
    Dataset("order_snapshots", "snapshot_date", "user_id", keeps_rows=True),
    Dataset("click_history", "archived_at", "userid"),
)


def write_daily_partitions(
    spark: SparkSession, lake: str, tables: Mapping[str, DataFrame]
) -> None:
    """Overwrite the lake's `DATASETS` with the raw, uncleaned `tables`, matched by name."""

    def write_dataset(dataset: Dataset) -> None:
        dataset.table(spark, lake).replace(
            tables[dataset.name].withColumn("lake_date", F.to_date(dataset.dated_by))
        )

    run_concurrently(spark, *[partial(write_dataset, dataset) for dataset in DATASETS])


def erase_users(spark: SparkSession, lake: str, requests: DataFrame) -> DataFrame:
    """Erase the `user_id`s in `requests`, a table of any size, and return an audit report per dataset and day.

    Returns (dataset, lake_date, rows_before, affected_rows, rows_after, users_after, anonymous_rows). Ids must match
    exactly, and null matches nothing. Only affected partitions are rewritten. Their old files are replaced once the
    new ones are complete, so a failure keeps the old rows and success leaves no copy. The lake is then read back,
    and `ErasureIncomplete` is raised if a requested id remains.
    """
    with temporary_store(spark) as materializer:
        ids = materializer(
            requests.select("user_id", F.lit(True).alias("is_requested"))
            .dropna()
            .distinct(),
            "requests",
        )
        return reduce(
            DataFrame.union,
            run_concurrently(
                spark,
                *[
                    partial(_erase_from_dataset, dataset, lake, ids)
                    for dataset in DATASETS
                ],
            ),
        )


def _erase_from_dataset(dataset: Dataset, lake: str, ids: DataFrame) -> DataFrame:
    table = dataset.table(ids.sparkSession, lake)
    user_column = dataset.user_column
    ids = ids.withColumnRenamed("user_id", user_column)

    def compute_daily_counts(suffix: str) -> DataFrame:
        """Count rows and users per day, aggregating by user before the join to avoid skew from shared accounts."""
        per_user = (
            table.read()
            .groupBy("lake_date", user_column)
            .count()
            .join(ids, user_column, "left")
        )
        per_day = per_user.groupBy("lake_date").agg(
            F.sum("count").alias(f"rows_{suffix}"),
            F.expr("sum(IF(is_requested, count, 0))").alias(f"requested_{suffix}"),
            F.count(user_column).alias(f"users_{suffix}"),
            F.expr(f"sum(IF({user_column} IS NULL, count, 0))").alias(
                f"anonymous_{suffix}"
            ),
        )
        return materialize(per_day, "census")

    before = compute_daily_counts("before")
    affected_days = [
        day
        for (day,) in before.filter("requested_before > 0")
        .select("lake_date")
        .collect()
    ]
    if partitions := [day.isoformat() for day in affected_days]:
        flagged = table.read(partitions).join(ids, user_column, "left")
        not_requested = F.isnull("is_requested")
        retained = (
            flagged.withColumn(user_column, F.when(not_requested, F.col(user_column)))
            if dataset.keeps_rows
            else flagged.filter(not_requested)
        )
        table.replace_partitions(retained, partitions)
    after = compute_daily_counts("after")
    if not after.filter("requested_after > 0").isEmpty():
        raise ErasureIncomplete(f"{table.path} still holds requested users")
    report = before.join(after, "lake_date", "left").fillna(0)
    return report.select(
        F.lit(dataset.name).alias("dataset"),
        *("lake_date", "rows_before", F.col("requested_before").alias("affected_rows")),
        *(
            "rows_after",
            "users_after",
            F.col("anonymous_after").alias("anonymous_rows"),
        ),
    )
