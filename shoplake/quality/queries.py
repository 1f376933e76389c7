"""Data-quality reports that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.quality import click_checks, csv_checks, snapshot_checks
from shoplake.sinks.files import FileTable
from shoplake.sources.raw_tables import (
    read_latest_shop_snapshot,
    read_snapshots,
    read_repartitioned,
    read_table,
)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every daily CSV file to detect type drift before loading."""
    return csv_checks.infer_schemas(read_repartitioned(spark, data_dir, "export_lines"))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines, partitioned by upload date, and return them with their rejection reasons."""
    quarantine = FileTable.scratch(spark, csv_checks.MALFORMED_LINES)
    quarantine.replace(
        csv_checks.find_malformed_lines(
            read_repartitioned(spark, data_dir, "export_lines")
        )
    )
    return quarantine.read()


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many snapshot rows are dropped as incomplete and which columns have missing values."""
    return snapshot_checks.profile_incomplete_rows(read_snapshots(spark, data_dir))


def snapshot_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in each snapshot, distinguishing exact duplicates from conflicting rows."""
    return snapshot_checks.find_duplicate_and_null_keys(read_snapshots(spark, data_dir))


def snapshot_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the dates on which an export was missing or had significantly fewer rows than the previous one."""
    return snapshot_checks.deliveries(read_snapshots(spark, data_dir))


def order_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to existing orders between snapshots, which the daily overwrite would otherwise hide."""
    return snapshot_checks.find_amended_orders(
        read_table(spark, data_dir, "order_snapshots")
    )


def order_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order in the latest snapshot that is missing from the join result, with the reason."""
    return snapshot_checks.find_dropped_orders(
        read_latest_shop_snapshot(spark, data_dir)
    )


def click_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile click message fields by hour to detect new fields, misspelled names and type changes."""
    return click_checks.profile_schema_drift(
        read_repartitioned(spark, data_dir, "click_messages")
    )


def click_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived clicks that each candidate watermark delay would have dropped."""
    return click_checks.profile_lateness(read_table(spark, data_dir, "click_history"))


def click_redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily redelivery counts and the maximum redelivery delay for archived clicks."""
    return click_checks.profile_redeliveries(
        read_table(spark, data_dir, "click_history")
    )
