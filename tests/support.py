"""Shared test helpers for building small inputs and comparing results regardless of row order."""

import os
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import to_ddl
from shoplake.sources.raw_tables import RAW_TABLES, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "binary": pa.binary(),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def sample_shop_dir(scale_factor: str) -> str:
    """Return the directory of sample raw tables for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def utc_time(time_of_day: str, day: int = 0) -> datetime:
    """Return a naive UTC datetime at `time_of_day`, `day` days after Monday 2025-03-03."""
    return datetime.fromisoformat(f"2025-03-03T{time_of_day}") + timedelta(days=day)


def page_view_row(time_of_day: str, url: str | None, view_count: int) -> tuple:
    """Build a page-view fact row for the one-minute window starting at `time_of_day`."""
    return (
        utc_time(time_of_day),
        utc_time(time_of_day) + timedelta(minutes=1),
        url,
        view_count,
    )


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows. Naive timestamps are interpreted as UTC."""
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def add_stream_file(
    folder: Path, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> None:
    """Atomically add one Parquet file to a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(columns, rows), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)


def write_shop(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all raw tables to `folder` and return its path. Omitted tables are written empty."""
    for name, columns in RAW_TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def collect_arrow(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table with naive UTC timestamps."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(collect_arrow(df))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(collect_rows(df)) == Counter(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
        )
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, allowing for rounding in doubles."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows, expected_rows = (
        sorted(_to_tuples(table), key=non_float_key) for table in (actual, expected)
    )
    assert Counter(map(non_float_key, actual_rows)) == Counter(
        map(non_float_key, expected_rows)
    )
    doubles = [
        [value for row in rows for value in row if isinstance(value, float)]
        for rows in (actual_rows, expected_rows)
    ]
    assert doubles[0] == pytest.approx(doubles[1], rel=1e-9, nan_ok=True)
