"""Readers and writers for the shop's CSV files: UTF-8, comma-separated, with embedded quotes escaped by doubling."""

import csv
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.functions.csv_text import split_fields
from shoplake.functions.parsing import READERS
from shoplake.functions.times import CSV_TIMESTAMP_FORMAT
from shoplake.operators.cleaning import snake_case_columns
from shoplake.operators.inference import infer_column_types
from shoplake.operators.order_fact import ShopTables
from shoplake.schemas import CSV_LAYOUTS, SHOP_COLUMNS, CsvLayout, to_ddl

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so exports are written as multiple part files.
EXPORT_ROWS_PER_FILE = 2_000_000

# Part files are unordered, so a landed file's header is stored in a sidecar file, named so that readers skip it.
_HEADER_SIDECAR = "_header"


class MissingColumnsError(ValueError):
    """Raised when export files are missing declared columns. `missing` maps each file name to those columns."""

    def __init__(self, missing: Mapping[str, list[str]]):
        super().__init__(
            "; ".join(
                f"{name} lacks {', '.join(columns)}"
                for name, columns in missing.items()
            )
        )
        self.missing = dict(missing)


def read_header(spark: SparkSession, path: str) -> str:
    """Return the first non-empty line of a file or part-file directory, or "" if none. A sidecar takes precedence."""
    sidecar_path = f"{path}/{_HEADER_SIDECAR}"
    has_sidecar = not storage.is_file(spark, path) and storage.exists(
        spark, sidecar_path
    )
    return storage.first_line(spark, sidecar_path if has_sidecar else path) or ""


def write_header_sidecar(spark: SparkSession, parts_dir: str, header: str) -> None:
    """Write the header line to a sidecar file in a directory of part files."""
    storage.write_line(spark, f"{parts_dir}/{_HEADER_SIDECAR}", header)


def _string_schema(layout: CsvLayout) -> str:
    return to_ddl(dict.fromkeys(layout.fields, "string"))


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read a CSV file, or a directory of part files, with one record per line.

    Header rows are dropped wherever they appear and extra fields are ignored. Empty or missing fields and
    unparseable numbers become null. Timestamps stay strings so that malformed values are not treated as missing.
    """
    raw_df = (
        spark.read.schema(_string_schema(layout))
        .options(**_DIALECT)
        .csv(storage.escape_glob(path))
    )
    is_header = reduce(and_, [F.col(name).eqNullSafe(name) for name in layout.fields])
    numeric_columns = {
        name: READERS[dtype](F.col(name))
        for name, dtype in layout.fields.items()
        if dtype in ("int", "double")
    }
    return snake_case_columns(raw_df.filter(~is_header).withColumns(numeric_columns))


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with no declared layout, using its header names verbatim and inferring types in an extra pass.

    Empty lines and lines equal to the header are skipped. Empty or missing fields become null, and extra fields
    are ignored. A file without a header yields no columns.
    """
    header = read_header(spark, path)
    line = F.col("line_text")
    lines_df = storage.read_lines(spark, path).toDF("line_text").filter(line != "")
    column_types = sorted(
        infer_column_types(lines_df.withColumn("header", F.lit(header))).collect()
    )
    records_df = lines_df.filter(line != header).select(
        split_fields(line).alias("fields")
    )
    columns = [
        F.nullif(F.get("fields", pos - 1), F.lit("")).cast(dtype).alias(name)
        for pos, name, dtype, _ in column_types
    ]
    return records_df.select(*columns)


def read_layouts_from_headers(spark: SparkSession, directory: str) -> list[CsvLayout]:
    """Derive the layouts of a directory's three shop files from their headers. Undeclared columns are strings.

    Raises `MissingColumnsError` if any declared columns are missing, listing all of them.
    """
    layouts, missing = [], {}
    for declared in CSV_LAYOUTS:
        [names] = csv.reader([read_header(spark, f"{directory}/{declared.file_name}")])
        if len(set(names)) < len(names):
            raise ValueError(f"The header of {declared.file_name} repeats a name")
        if missing_columns := [name for name in declared.fields if name not in names]:
            missing[declared.file_name] = missing_columns
        layouts.append(
            replace(
                declared,
                fields={name: declared.fields.get(name, "string") for name in names},
            )
        )
    if missing:
        raise MissingColumnsError(missing)
    return layouts


def read_shop_files(
    spark: SparkSession,
    directory: str,
    by_header: bool = False,
    read_fn: Callable[..., DataFrame] = read_csv,
) -> ShopTables:
    """Read the user, product and order files from a directory, ignoring any other files.

    Columns are matched by position, or by name if `by_header` is set. In that case, all three headers are
    validated before any rows are read.
    """
    layouts = read_layouts_from_headers(spark, directory) if by_header else CSV_LAYOUTS
    dfs = [
        read_fn(spark, f"{directory}/{layout.file_name}", layout) for layout in layouts
    ]
    return ShopTables(*[df.select(*columns) for df, columns in zip(dfs, SHOP_COLUMNS)])


def export_csv(rows: DataFrame, path: str, layout: CsvLayout) -> None:
    """Overwrite the CSV export at `path`. The columns of `rows` map to the layout's header by position."""
    rows.toDF(*layout.fields).write.options(
        **_DIALECT, maxRecordsPerFile=EXPORT_ROWS_PER_FILE
    ).csv(
        path,
        mode="overwrite",
        header=True,
        emptyValue="",
        lineSep="\n",
        timestampFormat=CSV_TIMESTAMP_FORMAT,
    )


def read_export(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read the output of `export_csv` as strings. All values round-trip, except that empty strings become null."""
    reader = spark.read.schema(_string_schema(layout)).options(**_DIALECT)
    return snake_case_columns(
        reader.csv(storage.escape_glob(path), header=True, multiLine=True, lineSep="\n")
    )


def read_typed_export(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Like `read_export`, but cast numeric columns back to their original types, preserving NaN and infinity."""
    df = read_export(spark, path, layout)
    dtypes = zip(df.columns, layout.fields.values())
    return df.withColumns(
        {
            name: F.col(name).try_cast(dtype)
            for name, dtype in dtypes
            if dtype in ("int", "double")
        }
    )
