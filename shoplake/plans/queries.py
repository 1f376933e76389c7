"""Entry points that run the batch jobs on a folder of raw tables.

Each function runs its job against new scratch tables and returns the stored output.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.functions.json_text import with_json_object
from shoplake.operators.clicks import click_to_json, parse_clicks
from shoplake.operators.order_fact import (
    clean_shop_tables,
    join_orders,
    build_order_fact,
)
from shoplake.operators.versions import build_validity_periods
from shoplake.plans import click_upkeep, ingestion, seeding, typed_tables
from shoplake.plans.warehouse import Warehouse
from shoplake.schemas import (
    CLICK_COLUMNS,
    CLICK_FIELDS,
    CSV_LAYOUTS,
    FACT_ORDERS,
    FACT_PAGE_VIEWS_BY_DAY,
    USERS_CSV,
    TableSpec,
)
from shoplake.sinks.base import Refresh
from shoplake.sinks.database import Database, DatabaseTable
from shoplake.sinks.files import FileTable
from shoplake.sinks.journal import JournalTable
from shoplake.sinks.targets import read_targets, create_scratch_targets
from shoplake.sources import raw_tables, synthetic
from shoplake.sources.csv_files import export_csv, read_export, read_shop_files
from shoplake.sources.lake import day_folder, import_archive
from shoplake.sources.messages import JsonLinesFolder
from shoplake.sources.raw_tables import (
    read_snapshots,
    read_repartitioned,
    read_table,
    get_shop_snapshot,
    list_snapshot_dates,
)
from shoplake.sources.replay import restore_files
from shoplake.streaming.archive import BULK_RECORD_LIMIT
from shoplake.streaming.feeds import Schedule
from shoplake.workspace import scratch_path

USER_COUNTRIES = TableSpec(
    "user_countries",
    {
        "user_id": "string",
        "version_no": "int",
        "country": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    key=("user_id", "version_no"),
)


def _build_latest_upload_lake(spark: SparkSession, data_dir: str) -> tuple[str, date]:
    """Return a lake with the latest upload's three shop files, and the upload date. Missing files are left empty."""
    lines = read_table(spark, data_dir, "export_lines")
    day = lines.agg(F.max("upload_date")).first()[0] or datetime.now(UTC).date()
    file_names = [layout.file_name for layout in CSV_LAYOUTS]
    lake = scratch_path(spark, "lake")
    restore_files(
        lines.filter(
            (F.col("upload_date") == day) & F.col("file_name").isin(file_names)
        ),
        lake,
    )
    for file_name in file_names:
        storage.make_folder(spark, f"{day_folder(lake, day)}/{file_name}")
    return lake, day


def raw_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's top-level CSV files and profile the landed copies."""
    drop_folders = restore_files(
        read_table(spark, data_dir, "export_lines"), scratch_path(spark, "drop")
    )
    lake = scratch_path(spark, "lake")
    ingestion.land_drop_folders(spark, drop_folders, lake)
    return ingestion.profile_landed_files(spark, lake)


def raw_ingestion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV files and archive the click messages in one lake, then count the stored lines."""
    drop_folders = restore_files(
        read_table(spark, data_dir, "export_lines"), scratch_path(spark, "drop")
    )
    clicks = raw_tables.message_backlog(spark, data_dir)
    lake = scratch_path(spark, "lake")
    ingestion.run_ingestion(
        spark, drop_folders, clicks, lake, Schedule.scratch(spark), BULK_RECORD_LIMIT
    )
    return ingestion.build_lake_inventory(spark, lake)


def landed_csv_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV files, store each as a typed table, and profile the stored columns."""
    drop_folders = restore_files(
        read_table(spark, data_dir, "export_lines"), scratch_path(spark, "drop")
    )
    lake = scratch_path(spark, "lake")
    ingestion.land_drop_folders(spark, drop_folders, lake)
    tables = typed_tables.store_typed_tables(spark, lake, scratch_path(spark, "typed"))
    return typed_tables.profile_tables(spark, tables)


def warehouse_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both fact tables, load the orders, stream the page views, and return totals for each target."""
    lake, day = _build_latest_upload_lake(spark, data_dir)
    warehouse = Warehouse(
        spark,
        create_scratch_targets(spark),
        scratch_path(spark, "quarantine"),
        Schedule.scratch(spark),
    )
    warehouse.reset()
    warehouse.run(lake, day, raw_tables.message_backlog(spark, data_dir))
    return warehouse.summary()


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 user dimension: each user's countries with their validity periods."""
    users = read_table(spark, data_dir, "user_snapshots")
    table = FileTable.scratch(spark, USER_COUNTRIES)
    table.replace(
        build_validity_periods(users, "user_id", "country", list_snapshot_dates(users))
    )
    return table.read()


def users_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first user snapshot to CSV, overwrite it with the latest snapshot, and read it back."""
    users = read_table(spark, data_dir, "user_snapshots")
    path = f"{scratch_path(spark, 'export')}/{USERS_CSV.file_name}"
    dates = list_snapshot_dates(users) or [None]
    for day in (dates[0], dates[-1]):
        export_csv(raw_tables.get_snapshot(users, day), path, USERS_CSV)
    return read_export(spark, path, USERS_CSV)


def click_messages_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every click message into its five typed fields."""
    return parse_clicks(read_repartitioned(spark, data_dir, "click_messages")).select(
        "message_id", *CLICK_COLUMNS
    )


def click_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived clicks as JSON messages and read them back, with each field as a raw string."""
    destination = JsonLinesFolder(scratch_path(spark, "messages"))
    seeding.publish_clicks(
        read_repartitioned(spark, data_dir, "click_history"), destination
    )
    payloads = destination.read(spark).select(F.col("payload").cast("string"))
    decoded = with_json_object(
        payloads, "fields", F.col("payload"), dict.fromkeys(CLICK_FIELDS, "string")
    )
    return decoded.select("fields.*", "payload").withColumnRenamed(
        "timestamp", "timestamp_text"
    )


def click_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the click history by event date and return the compaction report."""
    clicks = read_table(spark, data_dir, "click_history")
    table = FileTable.scratch(spark, click_upkeep.COMPACTED_CLICKS)
    click_upkeep.compact_clicks(clicks, table)
    return click_upkeep.build_compaction_report(clicks, table.read())


def seed_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate CSV files with the latest snapshots' row counts; return their orders joined to users and products."""
    row_counts = [
        raw_tables.get_latest_snapshot(table).count()
        for table in read_snapshots(spark, data_dir)
    ]
    folder = scratch_path(spark, "seeded")
    seeding.seed_shop(spark, folder, *row_counts)
    return FACT_ORDERS.project(
        join_orders(clean_shop_tables(read_shop_files(spark, folder)))
    )


def seed_click_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate click messages matching the topic's message count and time range; return them parsed."""
    received_micros = F.unix_micros("received_at")
    stats = read_table(spark, data_dir, "click_messages").agg(
        F.count("*"), F.min(received_micros), F.max(received_micros)
    )
    message_count, *time_range = stats.first()
    start, end = (
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)
        for micros in time_range
    )
    user_count = (
        read_table(spark, data_dir, "user_snapshots")
        .agg(F.count_distinct("user_id"))
        .first()[0]
    )

    destination = JsonLinesFolder(scratch_path(spark, "messages"))
    seeding.publish_clicks(
        synthetic.generate_click_backlog(
            spark, message_count, max(user_count, 1), start, end, seed=0
        ),
        destination,
    )
    return parse_clicks(destination.read(spark)).select(*CLICK_COLUMNS)
