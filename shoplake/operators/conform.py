"""Validates rows against a table's primary key, length and type constraints before loading."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.repeats import with_copy_counts
from shoplake.schemas import TableSpec


class KeyViolationError(ValueError):
    """Raised when a primary key is null or duplicated."""


class ConformResult(NamedTuple):
    """Accepted rows in the table's schema, and rejected rows with their original values, flags and `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def _any(conditions: Iterable[Column]) -> Column:
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def row_violation_flags(spec: TableSpec) -> dict[str, Column]:
    """Return a flag for each row-level constraint violation, keyed by name. The flags are never null."""
    string_cols = [
        name
        for name, data_type in spec.columns.items()
        if data_type == "string" and spec.text_limit
    ]
    decimal_types = {
        name: data_type
        for name, data_type in spec.columns.items()
        if data_type.startswith("decimal")
    }
    return {
        "null_key": _any(F.isnull(name) for name in spec.key),
        "text_too_long": _any(F.length(name) > spec.text_limit for name in string_cols),
        "money_out_of_range": _any(
            F.isnotnull(name) & F.col(name).try_cast(data_type).isNull()
            for name, data_type in decimal_types.items()
        ),
    }


def fits(spec: TableSpec) -> Column:
    """Return a predicate for rows with none of the `row_violation_flags` set."""
    return ~_any(row_violation_flags(spec).values())


def with_rejection_reason(df: DataFrame, violations: dict[str, Column]) -> DataFrame:
    """Add a flag column per violation, and a comma-separated `reason` naming those that apply."""
    reason = F.concat_ws(
        ",",
        *[F.when(is_violated, F.lit(name)) for name, is_violated in violations.items()],
    )
    return df.withColumns({**violations, "reason": reason})


def conform_values(df: DataFrame, spec: TableSpec) -> ConformResult:
    """Split rows into accepted and rejected without a shuffle. Assumes the key is already unique, as in aggregates."""
    return ConformResult(
        spec.project(df.filter(fits(spec))),
        with_rejection_reason(df.filter(~fits(spec)), row_violation_flags(spec)),
    )


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys with their total (`row_count`) and distinct (`version_count`) row counts."""
    return (
        with_copy_counts(df, "_copies")
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter((F.col("row_count") > 1) | _any(F.isnull(name) for name in key_cols))
    )


def validate_primary_key(df: DataFrame, spec: TableSpec) -> None:
    """Raise `KeyViolationError` unless the table's primary key is unique and non-null in `df`."""
    violation = (
        find_key_violations(df.select(*spec.key), spec.key)
        .drop("version_count")
        .first()
    )
    if violation is not None:
        raise KeyViolationError(
            f"The key of {spec.name} is null or repeated, for example {violation.asDict()}"
        )
