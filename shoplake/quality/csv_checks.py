"""Data-quality checks on raw lines from the daily landing directory: (line_id, upload_date, file_name, line_text)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.csv_text import is_well_quoted, split_fields
from shoplake.functions.parsing import READERS
from shoplake.functions.text import first_matching_label
from shoplake.operators.inference import infer_column_types
from shoplake.operators.joins import skew_lookup_join
from shoplake.schemas import CSV_LAYOUTS, CsvLayout, Partitioning, TableSpec
from shoplake.workspace import materialize

MALFORMED_LINES = TableSpec(
    "malformed_lines",
    {
        "line_id": "bigint",
        "upload_date": "date",
        "file_name": "string",
        "reason": "string",
        "line_text": "string",
    },
    key=("line_id",),
    partitioning=Partitioning.by_column("upload_date"),
)

_FILE_KEY = ["upload_date", "file_name"]


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines of the three shop files that violate their CSV layout, each with the first matching `reason`.

    Empty lines, headers and empty fields are not considered malformed.
    """
    file_name = F.col("file_name")
    line = F.col("line_text")
    header = F.coalesce(
        *[
            F.when(file_name == layout.file_name, layout.header)
            for layout in CSV_LAYOUTS
        ]
    )
    reason = F.coalesce(
        *[
            F.when(file_name == layout.file_name, _malformed_reason(layout))
            for layout in CSV_LAYOUTS
        ]
    )
    return (
        lines_df.filter(
            file_name.isin([layout.file_name for layout in CSV_LAYOUTS])
            & (line != "")
            & (line != header)
        )
        .withColumn("fields", split_fields(line))
        .withColumn("reason", F.explode(F.array_compact(F.array(reason))))
        .select(*MALFORMED_LINES.columns)
    )


def _malformed_reason(layout: CsvLayout) -> Column:
    def has_parse_error(*data_types: str) -> Column:
        has_error = F.lit(False)
        for index, data_type in enumerate(layout.fields.values()):
            if data_type in data_types:
                field = F.get("fields", index)
                has_error |= (field != "") & READERS[data_type](field).isNull()
        return has_error

    return first_matching_label(
        {
            "bad_quoting": ~is_well_quoted(F.col("line_text")),
            "too_few_fields": F.size("fields") < len(layout.fields),
            "too_many_fields": F.size("fields") > len(layout.fields),
            "bad_number": has_parse_error("int", "double"),
            "bad_timestamp": has_parse_error("timestamp"),
        }
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the name, inferred type and null count of each column in every top-level CSV file, without sampling.

    A file's first non-empty line is its header. All files are processed together, each distributed across tasks.
    """
    file_name = F.col("file_name")
    line = F.col("line_text")
    non_empty_df = lines_df.filter(
        file_name.endswith(".csv") & ~file_name.contains("/") & (line != "")
    )
    headers_df = materialize(
        non_empty_df.groupBy(*_FILE_KEY).agg(F.min_by(line, "line_id").alias("header")),
        "headers",
    )
    return infer_column_types(
        skew_lookup_join(non_empty_df, headers_df, _FILE_KEY), _FILE_KEY
    )
