"""Reconciles the fact tables of two targets. They are loaded independently, so a failure can leave them out of sync."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import FACT_ORDERS, FACT_PAGE_VIEWS, TableSpec, to_ddl
from shoplake.session import run_concurrently
from shoplake.sinks.files import FileTable
from shoplake.sinks.targets import Target

DIFFERENCE_TYPES = ("missing", "surplus", "different")


def get_differences_table(
    spark: SparkSession, spec: TableSpec, folder: str
) -> FileTable:
    """Return the table of mismatched keys, each with its `difference` type and `expected` and `actual` values."""
    key_columns = {name: spec.columns[name] for name in spec.key}
    values_type = f"struct<{to_ddl({name: data_type for name, data_type in spec.columns.items() if name not in key_columns})}>"
    columns = {
        "difference": "string",
        **key_columns,
        "expected": values_type,
        "actual": values_type,
    }
    return FileTable(
        spark, TableSpec(f"{spec.name}_differences", columns), f"{folder}/{spec.name}"
    )


def reconcile(
    spark: SparkSession,
    expected: Target,
    actual: Target,
    folder: str,
    tables: Sequence[TableSpec] = (FACT_ORDERS, FACT_PAGE_VIEWS),
) -> DataFrame:
    """Compare each table in full and return (table_name, missing_rows, surplus_rows, different_rows, equal_rows).

    A key is missing if it is only in `expected`, and surplus if it is only in `actual`. Strings must match exactly,
    and value comparison is null-safe. Neither target is modified; the differences tables in `folder` are
    overwritten with the mismatched keys (see `get_differences_table`).
    """

    def compare_table(spec: TableSpec) -> DataFrame:
        values = F.struct(*[name for name in spec.columns if name not in spec.key])
        expected_df, actual_df = (
            target.table(spark, spec).read().select(*spec.key, values.alias(side))
            for side, target in (("expected", expected), ("actual", actual))
        )
        difference_type = (
            F.when(F.isnull("actual"), "missing")
            .when(F.isnull("expected"), "surplus")
            .otherwise("different")
        )
        mismatches = expected_df.join(actual_df, list(spec.key), "full").filter(
            "NOT expected <=> actual"
        )
        report = get_differences_table(spark, spec, folder)
        report.replace(mismatches.withColumn("difference", difference_type))
        return report.read().agg(
            F.lit(spec.name).alias("table_name"),
            *[
                F.count_if(F.col("difference") == name).alias(f"{name}_rows")
                for name in DIFFERENCE_TYPES
            ],
            (expected_df.count() - F.count("expected")).alias("equal_rows"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(compare_table, spec) for spec in tables]),
    )
