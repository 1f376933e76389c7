"""Operators for versioned tables: latest records, change sets and validity periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import null_safe_anti_join


def get_latest_per_key(
    change_log: DataFrame, key: Sequence[str], version: str, *measures: Column
) -> DataFrame:
    """Return the row with the highest `version` for each key, plus any `measures` over all of the key's rows."""
    value_columns = [name for name in change_log.columns if name not in (*key, version)]
    latest = change_log.groupBy(*key).agg(
        F.max(F.struct(version, *value_columns)).alias("_latest"), *measures
    )
    return latest.select("*", "_latest.*").drop("_latest")


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Diff two keyed tables and return the changed rows, with `change_type` insert, update or delete.

    Deletes carry the old values. Values are compared with null-safe equality.
    """
    values = F.struct(*[name for name in new_df.columns if name not in key])
    joined = old_df.select(*key, values.alias("old")).join(
        new_df.select(*key, values.alias("new")), list(key), "full"
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        joined.filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            change_type.alias("change_type"),
            *key,
            F.coalesce("new", "old").alias("row")
        )
        .select("change_type", *key, "row.*")
    )


def get_upserted_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that a change set inserts or updates."""
    return changes.filter("change_type <> 'delete'").drop("change_type")


def get_deleted_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that a change set deletes."""
    return changes.filter("change_type = 'delete'").drop("change_type")


def apply_changes(
    old_df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `old_df` with the `changes` from `compute_change_set` applied."""
    return null_safe_anti_join(old_df, changes, key).unionByName(
        get_upserted_rows(changes)
    )


def build_validity_periods(
    snapshots: DataFrame, key: str, attribute: str, dates: Sequence[date]
) -> DataFrame:
    """Build an SCD Type 2 dimension from daily snapshots: one row per key and contiguous period with the same value.

    `dates` lists all snapshot dates in order. A period ends when the key is missing from a snapshot. If a key has
    several values on one date, the smallest is used. `valid_to` is exclusive, and null for the current version.
    """
    calendar = F.lit(list(dates)).cast("array<date>")
    daily = (
        snapshots.filter(F.isnotnull(key) & F.isnotnull(attribute))
        .groupBy(key, "snapshot_date")
        .agg(F.min(attribute).alias(attribute))
        .withColumn(
            "next_date",
            F.get(
                calendar, F.array_position(calendar, F.col("snapshot_date")).cast("int")
            ),
        )
    )
    # Each key now has at most one row per date, so window partitions are bounded by the number of snapshot dates.
    window = Window.partitionBy(key).orderBy("snapshot_date")
    same_version = (
        F.lag(F.struct("next_date", attribute))
        .over(window)
        .eqNullSafe(F.struct("snapshot_date", attribute))
    )
    return (
        daily.withColumn("starts_run", (~same_version).cast("int"))
        .withColumn("version_no", F.sum("starts_run").over(window).cast("int"))
        .groupBy(key, "version_no", attribute)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
    )
