"""Merge-on-read file tables for updates that are frequent or spread across all files."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.operators.versions import apply_changes, get_latest_per_key
from shoplake.schemas import TableSpec
from shoplake.sinks.base import Refresh
from shoplake.sinks.files import FileTable, Partitions
from shoplake.workspace import scratch_path

COMPACT_EVERY = 30

# Compaction fully rewrites an unpartitioned table, so defer it until the journal is this fraction of the base size.
MIN_JOURNAL_RATIO = 0.25


@dataclass(frozen=True)
class JournalTable:
    """A keyed merge-on-read table with its base table in `<path>/rows` and recent change sets in `<path>/journal`.

    A merge only appends its changes to the journal, and they are applied at read time. After `compact_every`
    change sets, the journal is compacted into the affected partitions.
    """

    spark: SparkSession
    spec: TableSpec
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    compact_every: int = COMPACT_EVERY

    @classmethod
    def scratch(cls, spark: SparkSession, spec: TableSpec) -> "JournalTable":
        """Return a new table in the shared scratch directory."""
        return cls(spark, spec, scratch_path(spark, spec.name))

    def create(self) -> None:
        self._journal.create()

    def reset(self) -> None:
        self._clear_journal()
        self._rows.reset()

    def read(
        self, partitions: Partitions = None, predicate: Column | str = "true"
    ) -> DataFrame:
        """Read the current snapshot of the whole table, or of the given `partitions`.

        `predicate` is pushed down to both the base and journal scans, so it must match all versions of a key or none.
        """
        base_df = self._rows.read(partitions).filter(predicate)
        if not self._journal.partitions():
            return base_df
        return apply_changes(
            base_df, self._net_changes(partitions, predicate), self.spec.key
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. The journal is compacted first, so a failure at any point preserves existing data."""
        if self._journal.partitions():
            self.compact(Refresh.single(self.spark))
        self._rows.replace(df)

    def upsert(self, df: DataFrame, refresh: Refresh) -> None:
        self.merge(df.withColumn("change_type", F.lit("update")), refresh)

    def merge(self, changes_df: DataFrame, refresh: Refresh) -> None:
        """Merge a change set. Idempotent: a retry re-appends the changes and completes any interrupted compaction."""
        sequence_number = 1 + max(map(int, self._journal.partitions()), default=0)
        if sequence_number == 1 and not storage.exists(self.spark, self._rows.path):
            # Bypass the journal: the first change set may be a full backfill that every later read would have to apply.
            self._rows.merge(changes_df, refresh)
            return
        self._journal.append(changes_df, replace(refresh, number=sequence_number))
        if (
            sequence_number >= self.compact_every and self._is_worth_compacting()
        ) or refresh.has(self._compaction_name):
            self.compact(refresh)

    def compact(self, refresh: Refresh) -> None:
        """Merge the journal into the base table, so that plain file readers see up-to-date data."""
        self._rows.merge(
            refresh.once(self._compaction_name, self._net_changes), refresh
        )
        self._clear_journal()

    @property
    def _rows(self) -> FileTable:
        return FileTable(
            self.spark, self.spec, f"{self.path}/rows", self.format, self.options
        )

    @property
    def _journal(self) -> FileTable:
        return replace(
            self._rows,
            spec=self.spec.as_log(change_type="string"),
            path=f"{self.path}/journal",
        )

    @property
    def _compaction_name(self) -> str:
        return f"net-changes-{self.spec.name}"

    def _is_worth_compacting(self) -> bool:
        if self.spec.partitioning:
            return True
        journal_bytes, base_bytes = (
            storage.get_file_count_and_size(self.spark, table.path)[1]
            for table in (self._journal, self._rows)
        )
        return journal_bytes >= MIN_JOURNAL_RATIO * base_bytes

    def _net_changes(
        self, partitions: Partitions = None, predicate: Column | str = "true"
    ) -> DataFrame:
        changes_df = self._journal.read().filter(predicate)
        if partitions is not None:
            changes_df = changes_df.filter(
                F.expr(self.spec.partitioning.expression)
                .cast("string")
                .isin(list(partitions))
            )
        return get_latest_per_key(changes_df, self.spec.key, "refresh_no").drop(
            "refresh_no"
        )

    def _clear_journal(self) -> None:
        if self._journal.partitions():
            self._journal.reset()
