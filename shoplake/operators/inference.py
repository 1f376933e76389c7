"""Infers CSV column types from all values, without sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.csv_text import split_fields
from shoplake.functions.parsing import read_integer, read_number, read_timestamp
from shoplake.functions.text import first_matching_label


def infer_column_types(
    lines: DataFrame, file_key_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (column_no, column_name, inferred_type, null_count) for each file identified by `file_key_cols`.

    `lines` contains every non-empty `line_text` with its file's `header`. The header line is treated as a row
    with no values, so header-only files are also reported.
    """
    line, header = F.col("line_text"), F.col("header")
    named_fields = F.arrays_zip(
        split_fields(header).alias("name"), split_fields(line).alias("text")
    )
    cells = (
        lines.select(
            *file_key_cols,
            (line != header).alias("is_record"),
            F.posexplode(named_fields).alias("index", "cell")
        )
        .filter("cell.name IS NOT NULL")
        .withColumn(
            "kind",
            F.when(
                F.col("is_record") & (F.col("cell.text") != ""),
                _infer_narrowest_type(F.col("cell.text")),
            ),
        )
    )
    group_cols = [
        *file_key_cols,
        (F.col("index") + 1).alias("column_no"),
        F.col("cell.name").alias("column_name"),
    ]
    type_counts = cells.groupBy(*group_cols, "kind").agg(
        F.count_if("is_record").alias("records")
    )
    return type_counts.groupBy(*file_key_cols, "column_no", "column_name").agg(
        _find_common_type(F.collect_set("kind")).alias("inferred_type"),
        F.sum(F.when(F.isnull("kind"), F.col("records")).otherwise(0)).alias(
            "null_count"
        ),
    )


def _infer_narrowest_type(text: Column) -> Column:
    return first_matching_label(
        {
            "int": read_integer(text).isNotNull(),
            "bigint": read_integer(text, "bigint").isNotNull(),
            "double": read_number(text).isNotNull() | (text == "NaN"),
            "timestamp": read_timestamp(text).isNotNull(),
            "string": F.lit(True),
        }
    )


def _find_common_type(data_types: Column) -> Column:
    def all_types_in(*allowed: str) -> Column:
        return (F.size(data_types) > 0) & F.forall(
            data_types, lambda data_type: data_type.isin(*allowed)
        )

    return first_matching_label(
        {
            "int": all_types_in("int"),
            "bigint": all_types_in("int", "bigint"),
            "double": all_types_in("int", "bigint", "double"),
            "timestamp": all_types_in("timestamp"),
            "string": F.lit(True),
        }
    )
