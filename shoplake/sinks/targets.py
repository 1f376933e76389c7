"""Named output targets for the fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import TableSpec
from shoplake.sinks.base import KeyedTable, Table
from shoplake.sinks.connectors import Connector, ConnectorTable, WarehouseTable
from shoplake.sinks.database import Database, DatabaseTable
from shoplake.sinks.files import FileTable, StagedFileTable
from shoplake.sinks.journal import JournalTable
from shoplake.workspace import scratch_path


@dataclass(frozen=True)
class Target:
    """An output target defined by a Spark data source format and its options.

    The `jdbc` format with a `url` selects a database. A file format with a `path` stores one directory per table
    under that path, with a change journal if `journal` is true, or a staging table if `staging` is true. Anything
    else is treated as a warehouse connector, where upserts require `sql_url`, the JDBC URL used to execute SQL.
    """

    name: str
    format: str
    options: Mapping[str, str] = field(repr=False)

    def table(self, spark: SparkSession, spec: TableSpec) -> Table:
        """Return this target's table for `spec`, for use in full loads."""
        options = dict(self.options)
        if self.format == "jdbc":
            return DatabaseTable(spark, spec, Database(options.pop("url"), options))
        if "path" in options:
            use_journal, use_staging = (
                options.pop(name, None) == "true" for name in ("journal", "staging")
            )
            table_class = (
                JournalTable
                if use_journal
                else StagedFileTable if use_staging else FileTable
            )
            return table_class(
                spark, spec, f"{options.pop('path')}/{spec.name}", self.format, options
            )
        if "sql_url" in options:
            database = Database(options.pop("sql_url"), options)
            return WarehouseTable(
                spark, spec, database, Connector(self.format, options)
            )
        return ConnectorTable(spark, spec, Connector(self.format, options))

    def keyed_table(self, spark: SparkSession, spec: TableSpec) -> KeyedTable:
        """Return this target's table for `spec`, checking that it supports upserts."""
        table = self.table(spark, spec)
        if isinstance(table, ConnectorTable):
            raise ValueError(
                f"Target {self.name} needs the option sql_url to keep {spec.name} current"
            )
        return table


def create_scratch_targets(spark: SparkSession) -> list[Target]:
    """Create operational and warehouse Parquet targets at new paths in the shared scratch directory."""
    return [
        Target(name, "parquet", {"path": scratch_path(spark, name)})
        for name in ("operational", "warehouse")
    ]


def read_targets(tables: Mapping[str, Table]) -> DataFrame:
    """Union the same table across targets, prepending a `target` column with each target's name."""
    target_dfs = [
        table.read().select(F.lit(name).alias("target"), "*")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, target_dfs)
