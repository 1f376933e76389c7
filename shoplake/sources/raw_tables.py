"""Readers for the shop's raw Parquet tables, each stored as `<name>.parquet` in one directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.operators.order_fact import ShopTables
from shoplake.schemas import (
    CLICK_COLUMNS,
    MESSAGE_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    USER_COLUMNS,
    to_ddl,
)
from shoplake.session import configure_session
from shoplake.sources.messages import MessageTable
from shoplake.sources.spreading import repartition_for_parallelism

RAW_TABLES = {
    "export_lines": {
        "line_id": "bigint",
        "upload_date": "date",
        "file_name": "string",
        "line_text": "string",
    },
    "user_snapshots": {"snapshot_date": "date", **USER_COLUMNS},
    "product_snapshots": {"snapshot_date": "date", **PRODUCT_COLUMNS},
    "order_snapshots": {"snapshot_date": "date", **ORDER_COLUMNS},
    "click_messages": MESSAGE_COLUMNS,
    "clock_fault_messages": MESSAGE_COLUMNS,
    "click_history": {
        "record_id": "bigint",
        "archived_at": "timestamp",
        **CLICK_COLUMNS,
    },
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the file or directory path of a raw table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema. Timestamps are stored without a time zone and treated as UTC."""
    return (
        configure_session(spark)
        .read.schema(to_ddl(RAW_TABLES[table_name]))
        .parquet(storage.escape_glob(table_path(data_dir, table_name)))
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a raw table and repartition it if needed, for jobs that parse or format every row."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def message_backlog(spark: SparkSession, data_dir: str) -> MessageTable:
    """Return the click messages as a source that can be streamed in place."""
    configure_session(spark)
    return MessageTable(table_path(data_dir, "click_messages"))


def read_snapshots(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the user, product and order snapshots for all dates."""
    return ShopTables(
        *[
            read_table(spark, data_dir, f"{entity}_snapshots")
            for entity in ("user", "product", "order")
        ]
    )


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return snapshots.agg(F.sort_array(F.collect_set("snapshot_date"))).first()[0]


def get_earliest_date(snapshots: DataFrame) -> date | None:
    """Return the earliest snapshot date, or None if the table is empty."""
    return snapshots.agg(F.min("snapshot_date")).first()[0]


def get_latest_date(snapshots: DataFrame) -> date | None:
    """Return the latest snapshot date, or None if the table is empty."""
    return snapshots.agg(F.max("snapshot_date")).first()[0]


def get_snapshot(snapshots: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Filter to one snapshot date and drop the date column. The date is a literal, so the filter is pushed down."""
    return snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date)).drop(
        "snapshot_date"
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows for this table's latest snapshot date."""
    return get_snapshot(snapshots, get_latest_date(snapshots))


def get_shop_snapshot(snapshots: ShopTables, snapshot_date: date | None) -> ShopTables:
    """Return the user, product and order snapshots for one date."""
    return ShopTables(*[get_snapshot(table, snapshot_date) for table in snapshots])


def read_latest_shop_snapshot(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the user, product and order snapshots for the latest date that has orders."""
    snapshots = read_snapshots(spark, data_dir)
    return get_shop_snapshot(snapshots, get_latest_date(snapshots.orders))
