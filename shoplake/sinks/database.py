"""Relational database sink over JDBC.

Spark's JDBC writer has no merge support, commits each task separately, and drops keys and column types on overwrite.
Executors therefore write to a staging table in parallel, and a single transaction loads the rows into the target.
"""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.versions import get_deleted_rows, get_upserted_rows
from shoplake.schemas import TableSpec
from shoplake.sinks.base import Refresh

URL_SETTING = "spark.shoplake.jdbc.url"
CREDENTIAL_VARIABLES = {
    "user": "SHOPLAKE_JDBC_USER",
    "password": "SHOPLAKE_JDBC_PASSWORD",
}

_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and options for Spark's JDBC source. `numPartitions` limits the number of concurrent connections.

    User and password come from the environment variables in `CREDENTIAL_VARIABLES` unless given as options.
    Timestamps are stored in the JVM's time zone, so run all JVMs in UTC.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by `URL_SETTING`, falling back to a new embedded database."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database in the driver JVM. Tasks can reach it only in local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach"
            )
        disable_log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark._jvm.java.lang.System.setProperty(*disable_log_property)
        return cls(f"jdbc:derby:memory:shop_{uuid.uuid4().hex};create=true")

    def properties(self) -> dict[str, str]:
        """Return the JDBC options merged with defaults and credentials."""
        credentials = {
            key: os.environ[name]
            for key, name in CREDENTIAL_VARIABLES.items()
            if name in os.environ
        }
        return {**_DEFAULT_OPTIONS, **credentials, **self.options}

    def _connect(self, spark: SparkSession):
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties().items():
            properties.setProperty(name, value)
        if "driver" not in self.options:
            return java.sql.DriverManager.getConnection(self.url, properties)
        # DriverManager cannot see JARs added by spark-submit, so load the configured driver class directly.
        driver_class = (
            java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self.options["driver"])
        )
        return driver_class.newInstance().connect(self.url, properties)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        connection = self._connect(spark)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def has_table(self, spark: SparkSession, name: str) -> bool:
        """Return whether the table exists in the connection's schema."""
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with declared column types and primary key. All writes are atomic."""

    spark: SparkSession
    spec: TableSpec
    database: Database

    @property
    def _is_derby(self) -> bool:
        return self.database.url.startswith("jdbc:derby:")

    def _column_definitions(self) -> list[str]:
        if "string" in self.spec.columns.values() and not self.spec.text_limit:
            raise ValueError(
                f"{self.spec.name} must declare a text limit to be stored in a database"
            )
        # Derby measures string length in UTF-16 code units, and one character can take two.
        varchar_length = (self.spec.text_limit or 0) * (2 if self._is_derby else 1)
        sql_types = {
            "string": f"VARCHAR({varchar_length})",
            "double": "DOUBLE PRECISION",
        }
        return [
            f"{name} {sql_types.get(dtype, dtype.upper())}"
            for name, dtype in self.spec.columns.items()
        ]

    def create_statement(self) -> str:
        """Build the CREATE TABLE statement."""
        definitions, key_columns = self._column_definitions(), list(self.spec.key)
        if self._is_derby:
            # Derby ignores trailing spaces in comparisons. Add the length to the key to distinguish 'a' from 'a '.
            string_keys = [
                name for name in key_columns if self.spec.columns[name] == "string"
            ]
            definitions += [
                f"{name}_length INT GENERATED ALWAYS AS (LENGTH({name}))"
                for name in string_keys
            ]
            key_columns += [f"{name}_length" for name in string_keys]
        if key_columns:
            definitions.append(f"PRIMARY KEY ({', '.join(key_columns)})")
        return f"CREATE TABLE {self.spec.name} ({', '.join(definitions)})"

    def create(self) -> None:
        if not self.database.has_table(self.spark, self.spec.name):
            self.database.execute(self.spark, self.create_statement())

    def reset(self) -> None:
        drop = (
            [f"DROP TABLE {self.spec.name}"]
            if self.database.has_table(self.spark, self.spec.name)
            else []
        )
        self.database.execute(self.spark, *drop, self.create_statement())

    def read(self) -> DataFrame:
        """Read the table in parallel, using the first timestamp column as the JDBC partition column."""
        options = self.database.properties()
        if ts_column := next(
            (name for name, dtype in self.spec.columns.items() if dtype == "timestamp"),
            None,
        ):
            query = f"(SELECT MIN({ts_column}) AS earliest, MAX({ts_column}) AS latest FROM {self.spec.name}) bounds"
            bounds_df = self.spark.read.jdbc(
                self.database.url, query, properties=options
            )
            earliest, latest = bounds_df.select(
                *[F.col(name).cast("string") for name in bounds_df.columns]
            ).first()
            if earliest != latest:
                partition_column = self._stored_names(self.spec.name)[ts_column]
                options |= {
                    "partitionColumn": partition_column,
                    "lowerBound": earliest,
                    "upperBound": latest,
                }
        if self._is_derby:
            options["pushDownPredicate"] = "false"
        df = self.spark.read.jdbc(self.database.url, self.spec.name, properties=options)
        return self.spec.project(df.toDF(*map(str.lower, df.columns)))

    def replace(self, df: DataFrame) -> None:
        with self._staged(df) as staging:
            self.database.execute(
                self.spark, f"DELETE FROM {self.spec.name}", self._insert_from(staging)
            )

    def upsert(self, df: DataFrame, refresh: Refresh) -> None:
        with self._staged(df, indexed=True) as staging:
            self.database.execute(
                self.spark, self._delete_keys_of(staging), self._insert_from(staging)
            )

    def merge(self, changes_df: DataFrame, refresh: Refresh) -> None:
        with (
            self._staged(get_deleted_rows(changes_df), indexed=True) as deletes,
            self._staged(get_upserted_rows(changes_df), indexed=True) as upserts,
        ):
            statements = (
                self._delete_keys_of(deletes),
                self._delete_keys_of(upserts),
                self._insert_from(upserts),
            )
            self.database.execute(self.spark, *statements)

    def append(self, df: DataFrame, refresh: Refresh) -> None:
        """Append a refresh's distinct rows to a log table. Idempotent: a retry replaces the previous attempt."""
        with self._staged(
            df.withColumn("refresh_no", F.lit(refresh.number))
        ) as staging:
            delete_previous_attempt = (
                f"DELETE FROM {self.spec.name} WHERE refresh_no = {refresh.number:d}"
            )
            self.database.execute(
                self.spark, delete_previous_attempt, self._insert_from(staging)
            )

    def _stored_names(self, table: str) -> dict[str, str]:
        """Map lowercase column names to their names in the database, since some databases uppercase identifiers."""
        columns = self.spark.read.jdbc(
            self.database.url, table, properties=self.database.properties()
        ).columns
        return {name.lower(): name for name in columns}

    def _load(self, df: DataFrame, table: str) -> None:
        renamed_df = df.withColumnsRenamed(self._stored_names(table))
        renamed_df.write.jdbc(
            self.database.url, table, "append", self.database.properties()
        )

    def _index(self, staging: str) -> None:
        self.database.execute(
            self.spark,
            f"CREATE INDEX {staging}_key ON {staging} ({', '.join(self.spec.key)})",
        )

    def _padded_columns(self) -> list[str]:
        return [
            name
            for name, dtype in self.spec.columns.items()
            if dtype == "string" and self._is_derby
        ]

    def _delete_keys_of(self, staging: str) -> str:
        table, key = self.spec.name, self.spec.key
        conditions = [f"s.{name} = {table}.{name}" for name in key]
        conditions += [
            f"LENGTH(s.{name}) = LENGTH({table}.{name})"
            for name in key
            if name in self._padded_columns()
        ]
        return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {' AND '.join(conditions)})"

    def _insert_from(self, staging: str) -> str:
        """Build the INSERT from a staging table. DISTINCT removes duplicates from tasks retried after committing."""
        columns = ", ".join(self.spec.columns)
        select_list = ", ".join(
            [
                columns,
                *[
                    f"LENGTH({name}) AS {name}_length"
                    for name in self._padded_columns()
                ],
            ]
        )
        dedup_query = f"SELECT DISTINCT {select_list} FROM {staging}"
        return f"INSERT INTO {self.spec.name} ({columns}) SELECT {columns} FROM ({dedup_query}) s"

    @contextmanager
    def _staged(self, df: DataFrame, indexed: bool = False) -> Iterator[str]:
        self.create()
        staging = f"{self.spec.name}_staging_{uuid.uuid4().hex[:8]}"
        self.database.execute(
            self.spark,
            f"CREATE TABLE {staging} ({', '.join(self._column_definitions())})",
        )
        try:
            self._load(self.spec.project(df), staging)
            if indexed:
                self._index(staging)
            yield staging
        finally:
            self.database.execute(self.spark, f"DROP TABLE {staging}")
