"""Tables stored as plain partitioned files, compatible with any Parquet or ORC reader.

Updates use dynamic partition overwrite: Spark writes to a staging directory and swaps the partitions in only after
the whole job succeeds, so a failed write leaves existing data intact. This requires a partition column, so an
unpartitioned table stores all its files in a single partition, `version=current`.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.operators.joins import null_safe_semi_join, null_safe_anti_join
from shoplake.operators.versions import get_upserted_rows
from shoplake.schemas import Partitioning, TableSpec, to_ddl
from shoplake.sinks.base import Refresh
from shoplake.workspace import scratch_path

# Partition values as strings. None selects the whole table.
Partitions = Collection[str] | None

UNPARTITIONED = Partitioning("version", "'current'")

# Compact a partition once it contains files from this many writes.
COMPACTION_THRESHOLD = 30

_STAGING_DIR_PREFIX = ".spark-staging-"
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class FileTable:
    """A file-based table that supports one writer at a time. Updates rewrite only the affected partitions."""

    spark: SparkSession
    spec: TableSpec
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, spec: TableSpec) -> "FileTable":
        """Return a new table in the shared scratch directory."""
        return cls(spark, spec, scratch_path(spark, spec.name))

    def create(self) -> None:
        storage.make_folder(self.spark, self.path)

    def reset(self) -> None:
        empty_df = self._arranged(self.spec.empty(self.spark))
        self._writer(empty_df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the table. If `partitions` is given, all other partitions are pruned before file listing."""
        paths = self._existing_folders(partitions)
        if not paths:
            return self.spec.empty(self.spark)
        reader = self.spark.read.format(self.format).schema(to_ddl(self.spec.columns))
        df = reader.options(**self.options, basePath=self.path).load(
            [storage.escape_glob(path) for path in paths]
        )
        return df.select(*self.spec.columns)

    def partitions(self) -> set[str]:
        """Return the values of the existing partitions."""
        partition_specs = [
            name.split("=", 1)
            for name in storage.list_folder(self.spark, self.path)
            if "=" in name
        ]
        if unexpected_columns := {column for column, _ in partition_specs} - {
            self._layout.column
        }:
            raise ValueError(
                f"{self.path} is divided by {unexpected_columns.pop()}, not by {self._layout.column}"
            )
        return {value for _, value in partition_specs}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return set(
            df.agg(
                F.collect_set(F.expr(self._layout.expression).cast("string"))
            ).first()[0]
        )

    def replace(self, df: DataFrame) -> None:
        self.replace_partitions(df, None)

    def replace_partitions(self, df: DataFrame, partitions: Partitions) -> None:
        """Overwrite `partitions` with `df`, which may be derived from this table. Other partitions are unchanged."""
        old_files = self._files(partitions)
        self._overwrite(self._arranged(df))
        self._empty_unwritten(old_files, partitions)

    def append(self, df: DataFrame, refresh: Refresh) -> None:
        """Append a refresh to a log table. Idempotent: each refresh has its own partition, which a retry overwrites."""
        self._overwrite(
            self.spec.project(df.withColumn("refresh_no", F.lit(refresh.number)))
        )

    def insert(self, df: DataFrame) -> None:
        """Append `df` without checking for existing keys."""
        self._writer(self._arranged(df)).save(self.path, mode="append")

    def opens_partition(self) -> Column:
        """Return a predicate matching rows whose partition does not exist yet, and whose key must therefore be new.

        Never null. Interrupted partition swaps are completed first, since they can hide an existing partition.
        """
        self._finish_swaps()
        # Pass all values to the JVM in one SQL string; `isin` would make a Py4J call per value.
        in_list = ", ".join(map(repr, sorted(self.partitions())))
        return F.expr(
            f"(CAST({self._layout.expression} AS string) NOT IN ({in_list})) IS TRUE"
            if in_list
            else "true"
        )

    def insert_missing(
        self,
        df: DataFrame,
        partitions: Collection[str],
        scan_filter: Column,
        is_new: Column,
    ) -> None:
        """Insert rows whose key is not among the existing rows in `partitions` that match `scan_filter`.

        `df` must already be deduplicated. Rows matching `is_new`, which must never be null, skip the key lookup.
        """
        self._finish_swaps()
        candidates_df = df.filter(~is_new)
        existing_df = null_safe_semi_join(
            self.read(partitions).filter(scan_filter), candidates_df, self.spec.key
        )
        self.insert(
            null_safe_anti_join(candidates_df, existing_df, self.spec.key).union(
                df.filter(is_new)
            )
        )

    def consolidate(
        self, partitions: Partitions, after: int = COMPACTION_THRESHOLD
    ) -> None:
        """Compact each of `partitions` that contains files from at least `after` writes."""
        writes = {
            (_parse_partition_value(file), *_WRITE_ID_PATTERN.findall(file))
            for file in self._files(partitions)
        }
        if to_compact := [
            name
            for name, count in Counter(write[0] for write in writes).items()
            if count >= after
        ]:
            self._overwrite(self._arranged(self.read(to_compact)))

    def upsert(self, df: DataFrame, refresh: Refresh) -> None:
        """Upsert rows by key, writing each affected partition once. Materialize `df` before calling."""
        self._finish_swaps()
        df = self.spec.project(df)
        if partitions := self.partitions_of(df):
            self._overwrite(
                self._arranged(
                    null_safe_anti_join(self.read(partitions), df, self.spec.key).union(
                        df
                    )
                )
            )

    def merge(self, changes_df: DataFrame, refresh: Refresh) -> None:
        keys_df = self.spec.project(changes_df)
        upserts_df = self.spec.project(get_upserted_rows(changes_df))
        partitions = self.partitions_of(keys_df)
        if self._existing_folders(partitions) or refresh.has(self._staging_name):
            self.rewrite(
                partitions,
                lambda df: null_safe_anti_join(df, keys_df, self.spec.key).union(
                    upserts_df
                ),
                refresh,
            )
        elif partitions:
            self._overwrite(self._arranged(upserts_df))

    def rewrite(
        self,
        partitions: Partitions,
        transform: Callable[[DataFrame], DataFrame],
        refresh: Refresh,
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their rows exactly once per refresh.

        The result is first materialized in the refresh's directory, so a retry does not reapply the transform.
        """
        staged_df = refresh.once(
            self._staging_name, lambda: self._arranged(transform(self.read(partitions)))
        )
        old_files = self._files(partitions)
        self._overwrite(staged_df)
        self._empty_unwritten(old_files, partitions)

    @property
    def _layout(self) -> Partitioning:
        return self.spec.partitioning or UNPARTITIONED

    @property
    def _staging_name(self) -> str:
        return f"new-{self.spec.name}"

    def _existing_folders(self, partitions: Partitions) -> list[str]:
        existing = self.partitions()
        if partitions is None:
            return [self.path] if existing else []
        return [
            f"{self.path}/{self._layout.column}={value}"
            for value in sorted(existing & set(partitions))
        ]

    def _files(self, partitions: Partitions) -> set[str]:
        return (
            set(self.read(partitions).inputFiles())
            if self._existing_folders(partitions)
            else set()
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Project to the table schema and rebalance so small partitions get one file and skewed ones many tasks."""
        df = self.spec.project(df).withColumn(
            self._layout.column, F.expr(self._layout.expression)
        )
        return (
            df.hint("rebalance", self._layout.column) if self.spec.partitioning else df
        )

    def _writer(self, prepared_df: DataFrame) -> DataFrameWriter:
        return (
            prepared_df.write.format(self.format)
            .options(**self.options)
            .partitionBy(self._layout.column)
        )

    def _overwrite(self, prepared_df: DataFrame) -> None:
        """Overwrite only the partitions present in `prepared_df`."""
        self._writer(prepared_df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def _empty_unwritten(self, old_files: set[str], partitions: Partitions) -> None:
        """Truncate partitions that still contain stale files because the overwrite had no rows for them."""
        if old_files:
            for path in self._existing_folders(
                {*map(_parse_partition_value, old_files & self._files(partitions))}
            ):
                replace(self, path=path).reset()

    def _finish_swaps(self) -> None:
        """Recover fully staged partitions from a write that failed after deleting their previous versions."""
        for name in storage.list_folder(self.spark, self.path):
            staged = (
                storage.list_folder(self.spark, f"{self.path}/{name}")
                if name.startswith(_STAGING_DIR_PREFIX)
                else []
            )
            for entry in staged if "_SUCCESS" in staged else []:
                if "=" in entry and not storage.exists(
                    self.spark, f"{self.path}/{entry}"
                ):
                    storage.move(
                        self.spark,
                        f"{self.path}/{name}/{entry}",
                        f"{self.path}/{entry}",
                    )


def _parse_partition_value(file: str) -> str:
    return unquote(file.split("/")[-2].partition("=")[2])


class StagedFileTable(FileTable):
    """A file table that upserts like a warehouse bulk load: write to a staging table, then merge."""

    @property
    def staging(self) -> FileTable:
        """The sibling staging table that holds a refresh's rows until they are merged."""
        spec = replace(self.spec, name=f"{self.spec.name}_staging", partitioning=None)
        return FileTable(
            self.spark, spec, f"{self.path}_staging", self.format, self.options
        )

    def upsert(self, df: DataFrame, refresh: Refresh) -> None:
        self.staging.replace(df)
        super().upsert(self.staging.read(), refresh)
        self.staging.reset()
