"""Storage-independent interfaces for sink tables."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession

from shoplake import storage
from shoplake.schemas import TableSpec
from shoplake.workspace import scratch_path


@dataclass(frozen=True)
class Refresh:
    """Context for writing one batch of changes: its batch ID and a staging directory for intermediate results.

    A stream that replays a batch after a crash gets the same batch ID and directory.
    """

    spark: SparkSession
    number: int
    folder: str

    @classmethod
    def single(cls, spark: SparkSession, batch_id: int = 0) -> "Refresh":
        """Create a standalone refresh for use outside a stream."""
        return cls(spark, batch_id, scratch_path(spark, "refresh"))

    def store(self, df: DataFrame, name: str, split_by: str | None = None) -> DataFrame:
        """Materialize `df` as Parquet in the staging directory and read it back.

        If `split_by` is given, the output is partitioned by that column to allow partition pruning.
        """
        writer = (
            df.write.partitionBy(split_by).option("partitionOverwriteMode", "static")
            if split_by
            else df.write
        )
        writer.parquet(f"{self.folder}/{name}", mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(
            storage.escape_glob(f"{self.folder}/{name}")
        )

    def once(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a result like `store`, but reuse the first completed result when the batch is replayed.

        Use this for data derived from a table that the same batch later modifies. Recomputing it would
        double-count the changes or read a partially written table.
        """
        if self.has(name):
            return self.spark.read.parquet(storage.escape_glob(f"{self.folder}/{name}"))
        staged_df = self.store(build_df(), name)
        storage.make_folder(self.spark, f"{self.folder}/{name}.complete")
        return staged_df

    def has(self, name: str) -> bool:
        """Return whether `once` has written the completion marker for `name`."""
        return storage.exists(self.spark, f"{self.folder}/{name}.complete")


class Table(Protocol):
    """A sink table. Writers match columns by name and write them in schema order."""

    spec: TableSpec

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def reset(self) -> None:
        """Reset to an empty table with the declared schema, regardless of its previous state."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. If computing or writing it fails, the existing rows are preserved."""


class KeyedTable(Table, Protocol):
    """A table that supports upserts by key."""

    def upsert(self, df: DataFrame, refresh: Refresh) -> None:
        """Insert rows with new keys and update rows with existing keys. Replaying a batch is idempotent."""


@runtime_checkable
class MergeableTable(KeyedTable, Protocol):
    """A keyed table that also supports deletes."""

    def merge(self, changes_df: DataFrame, refresh: Refresh) -> None:
        """Apply the inserts, updates and deletes in a materialized `compute_change_set` result.

        Replaying a batch is idempotent.
        """


class LogTable(Table, Protocol):
    """An append-only table without a key; see `TableSpec.as_log`."""

    def append(self, df: DataFrame, refresh: Refresh) -> None:
        """Append `df`, tagging each row with the batch ID of `refresh`."""
