"""Convert the lake's CSV files to typed Parquet tables and profile the stored data."""

from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.schemas import TableSpec
from shoplake.session import run_concurrently
from shoplake.sources.csv_files import read_csv_with_inferred_schema
from shoplake.sources.lake import day_folder, list_landed_files

COLUMN_PROFILE = TableSpec(
    "column_profile",
    {
        "upload_date": "date",
        "file_name": "string",
        "column_no": "int",
        "column_name": "string",
        "stored_type": "string",
        **dict.fromkeys(("row_count", "null_count", "distinct_count"), "bigint"),
        **dict.fromkeys(("min_number", "max_number"), "double"),
    },
)


class TypedTable(NamedTuple):
    """A Parquet table at `path` converted from a landed file, with the file's original `header` names."""

    day: date
    file_name: str
    header: list[str]
    path: str


def store_typed_tables(
    spark: SparkSession, lake_dir: str, output_dir: str, since: date = date.min
) -> list[TypedTable]:
    """Overwrite `<output_dir>/YYYY/MM/DD/<name>.parquet` for each file with a header landed on or after `since`."""

    def convert_file(day: date, name: str) -> TypedTable | None:
        df = read_csv_with_inferred_schema(spark, f"{day_folder(lake_dir, day)}/{name}")
        path = f"{day_folder(output_dir, day)}/{name}"
        if not df.columns:
            return None
        table = TypedTable(
            day, name.replace(storage.ESCAPED_COLON, ":"), df.columns, f"{path}.parquet"
        )
        df.toDF(*deduplicate_column_names(df.columns)).write.parquet(
            table.path, mode="overwrite"
        )
        return table

    jobs = [
        partial(convert_file, day, name)
        for day, name in list_landed_files(spark, lake_dir)
        if day >= since
    ]
    return [table for table in run_concurrently(spark, *jobs) if table]


def deduplicate_column_names(header: list[str]) -> list[str]:
    """Append the 1-based column position to empty or duplicate names, comparing case-insensitively."""
    unique_names = {}
    for position, name in enumerate(header, 1):
        while not name or name.lower() in unique_names:
            name = f"{name}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def profile_tables(spark: SparkSession, tables: list[TypedTable]) -> DataFrame:
    """Return one `COLUMN_PROFILE` row per column, computed in a single pass over all tables.

    NaN counts as one distinct value but is excluded from the minimum and maximum.
    """
    if not tables:
        return COLUMN_PROFILE.empty(spark)
    group_columns = list(COLUMN_PROFILE.columns)[:5]
    unpivoted_df = reduce(
        DataFrame.union, [_unpivot_table(spark, table) for table in tables]
    )
    value_counts_df = unpivoted_df.groupBy(*group_columns, "value").agg(
        F.sum("rows").alias("rows")
    )
    is_numeric = F.col("stored_type").isin("int", "bigint", "double") & (
        F.col("value") != "NaN"
    )
    numeric_value = F.when(is_numeric, F.col("value").try_cast("double"))
    null_count = F.sum(F.when(F.isnull("value"), F.col("rows")).otherwise(0))
    profile_df = value_counts_df.groupBy(*group_columns).agg(
        F.sum("rows"),
        null_count,
        F.count("value"),
        F.min(numeric_value),
        F.max(numeric_value),
    )
    return profile_df.toDF(*COLUMN_PROFILE.columns)


def _unpivot_table(spark: SparkSession, table: TypedTable) -> DataFrame:
    """Unpivot a table to one row per cell, with values cast to string.

    An all-null placeholder row with zero weight ensures that empty tables still appear in the profile.
    """
    df = spark.read.parquet(storage.escape_glob(table.path))
    df = df.toDF(*[f"column{index}" for index in range(len(table.header))])

    def build_cell_struct(
        position: int, header_name: str, name: str, data_type: str
    ) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
        value = (F.col(name) + 0.0 if data_type == "double" else F.col(name)).cast(
            "string"
        )
        fields = {
            "column_no": position,
            "column_name": header_name,
            "stored_type": data_type,
            "value": value,
        }
        return F.struct(
            *[
                F.lit(field_value).alias(field_name)
                for field_name, field_value in fields.items()
            ]
        )

    cell_structs = [
        build_cell_struct(index + 1, table.header[index], *name_and_type)
        for index, name_and_type in enumerate(df.dtypes)
    ]
    weighted_df = df.withColumn("rows", F.lit(1)).unionByName(
        spark.range(1, numPartitions=1).toDF("rows"), True
    )
    source_columns = F.lit(table.day).alias("upload_date"), F.lit(
        table.file_name
    ).alias("file_name")
    return weighted_df.select(*source_columns, F.inline(F.array(*cell_structs)), "rows")
