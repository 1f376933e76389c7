"""Sinks for warehouses that do not enforce primary keys and whose Spark connector can bulk-load but not merge."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import TableSpec
from shoplake.sinks.database import DatabaseTable
from shoplake.workspace import temporary_store


@dataclass(frozen=True)
class Connector:
    """A Spark data source that accepts a table name through the `dbtable` option."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        return (
            spark.read.format(self.format)
            .options(**self.options, dbtable=table_name)
            .load()
        )

    def save(self, df: DataFrame, table_name: str, mode: str) -> None:
        df.write.format(self.format).mode(mode).options(
            **self.options, dbtable=table_name
        ).save()


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed only through its Spark connector, which is sufficient for full loads."""

    spark: SparkSession
    spec: TableSpec
    connector: Connector

    def create(self) -> None:
        self.connector.save(self.spec.empty(self.spark), self.spec.name, "ignore")

    def reset(self) -> None:
        self.connector.save(self.spec.empty(self.spark), self.spec.name, "overwrite")

    def read(self) -> DataFrame:
        return self.spec.project(self.connector.read(self.spark, self.spec.name))

    def replace(self, df: DataFrame) -> None:
        """Fully materialize `df` before overwriting the table. Atomicity of the load depends on the connector."""
        with temporary_store(self.spark) as materialize:
            self.connector.save(
                materialize(self.spec.project(df), self.spec.name),
                self.spec.name,
                "overwrite",
            )


@dataclass(frozen=True)
class WarehouseTable(DatabaseTable):
    """A warehouse table in which readers always see one row per key.

    The `connector` bulk-loads rows into a staging table, with columns in schema order. The `database` connection
    only executes SQL statements: one transaction merges the staged rows, and the staging table is dropped.
    """

    connector: Connector

    def create_statement(self) -> str:
        return (
            f"CREATE TABLE {self.spec.name} ({', '.join(self._column_definitions())})"
        )

    def read(self) -> DataFrame:
        df = self.connector.read(self.spark, self.spec.name)
        return self.spec.project(df.toDF(*map(str.lower, df.columns)))

    def _load(self, df: DataFrame, table_name: str) -> None:
        self.connector.save(
            df.toDF(*self.connector.read(self.spark, table_name).columns),
            table_name,
            "append",
        )

    def _index(self, staging_table: str) -> None:
        """Skip index creation, since warehouses do not use indexes for joins."""
