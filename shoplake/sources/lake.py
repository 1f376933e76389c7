"""Directory layout of the raw data lake.

    <lake>/YYYY/MM/DD/<name>.csv/                                        landed part files and header sidecar
    <lake>/clickstream/status=S/schema_version=N/year=Y/month=M/day=D/   newline-delimited JSON

Archived and quarantined messages share one table, so that a single commit covers both.
"""

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import storage
from shoplake.functions.json_text import is_json
from shoplake.functions.text import replace_line_breaks
from shoplake.functions.times import ISO_TIMESTAMP_FORMAT, day_prefix, day_start
from shoplake.operators.clicks import parse_clicks
from shoplake.schemas import CLICK_COLUMNS, MESSAGE_COLUMNS, TableSpec, to_ddl

CLICKSTREAM = "clickstream"
CLICK_SCHEMA_VERSION = 1
ARCHIVE_PARTITION_COLUMNS = ("status", "schema_version", "year", "month", "day")

_ARCHIVED = "archived"
_QUARANTINED = "quarantined"
_JSON_OPTIONS = {"timestampFormat": ISO_TIMESTAMP_FORMAT}
_LANDED_LINES = TableSpec(
    "landed_lines",
    {"day_prefix": "string", "file_name": "string", "line_text": "string"},
)
_ARCHIVE_LINES = TableSpec(
    "archive_lines", {"value": "string", "year": "int", "month": "int", "day": "int"}
)


def day_folder(lake_root: str, day: date) -> str:
    """Return the landing directory for an upload date."""
    return f"{lake_root}/{day_prefix(day)}"


def archive_folder(lake_root: str) -> str:
    """Return the clickstream archive directory."""
    return f"{lake_root}/{CLICKSTREAM}"


def list_landed_files(spark: SparkSession, lake_root: str) -> list[tuple[date, str]]:
    """Return the upload date and name of every landed file."""
    prefixes = [()]
    for _ in ("year", "month", "day"):
        children = {
            prefix: storage.list_folder(spark, "/".join([lake_root, *prefix]))
            for prefix in prefixes
        }
        prefixes = [
            (*prefix, name)
            for prefix, names in children.items()
            for name in names
            if name.isdecimal()
        ]
    days = [date(*map(int, prefix)) for prefix in prefixes]
    entries = [
        (day, name)
        for day in days
        for name in storage.list_folder(spark, day_folder(lake_root, day))
    ]
    return [(day, name) for day, name in entries if name.endswith(".csv")]


def read_landed_lines(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read the lines of all landed files in a single scan, as (day_prefix, file_name, line_text)."""
    try:
        lines_df = spark.read.text(
            f"{storage.escape_glob(lake_root)}/[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/*.csv"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _LANDED_LINES.empty(spark)
    relative_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -5), "/", 4
    )
    encoded_name = F.replace(
        F.substring_index(relative_dir, "/", -1), F.lit("+"), F.lit("%2B")
    )
    file_name = F.replace(
        F.url_decode(encoded_name), F.lit(storage.ESCAPED_COLON), F.lit(":")
    )
    return lines_df.select(
        F.substring_index(relative_dir, "/", 3), file_name, "value"
    ).toDF(*_LANDED_LINES.columns)


def to_archive_lines(messages_df: DataFrame) -> DataFrame:
    """Serialize each message to one text line and add the partition columns, based on its arrival date.

    Valid JSON is kept as written regardless of schema, to preserve unknown fields. Any other message is
    quarantined as a JSON record with a Base64-encoded payload.
    """
    payload_text = F.col("payload").cast("string")
    quarantine_record = F.to_json(F.struct(*MESSAGE_COLUMNS), _JSON_OPTIONS)
    return messages_df.withColumn("valid", is_json(payload_text)).select(
        F.when(F.col("valid"), replace_line_breaks(payload_text))
        .otherwise(quarantine_record)
        .alias("value"),
        F.when(F.col("valid"), _ARCHIVED).otherwise(_QUARANTINED).alias("status"),
        F.lit(CLICK_SCHEMA_VERSION).alias("schema_version"),
        F.date_format("received_at", "yyyy").alias("year"),
        F.date_format("received_at", "MM").alias("month"),
        F.date_format("received_at", "dd").alias("day"),
    )


def import_archive(messages_df: DataFrame, lake_root: str) -> None:
    """Bootstrap the archive from stored messages for batch jobs to read. The archive must not exist yet."""
    rebalanced_df = to_archive_lines(messages_df).hint(
        "rebalance", *ARCHIVE_PARTITION_COLUMNS
    )
    rebalanced_df.write.partitionBy(*ARCHIVE_PARTITION_COLUMNS).text(
        archive_folder(lake_root)
    )


def _read_lines(spark: SparkSession, lake_root: str, status: str) -> DataFrame:
    lines_df = spark.read.text(storage.escape_glob(archive_folder(lake_root)))
    has_files = "status" in lines_df.columns
    return (
        lines_df.filter(F.col("status") == status)
        if has_files
        else _ARCHIVE_LINES.empty(spark)
    )


def read_archive(
    spark: SparkSession, lake_root: str, since: date = date.min
) -> DataFrame:
    """Read the committed archive as (day_prefix, json_line), pruning partitions dated before `since`."""
    day = F.make_date("year", "month", "day")
    lines_df = _read_lines(spark, lake_root, _ARCHIVED).filter(day >= day_start(since))
    return lines_df.select(
        F.date_format(day, "yyyy/MM/dd").alias("day_prefix"),
        F.col("value").alias("json_line"),
    )


def read_archived_clicks(
    spark: SparkSession, lake_root: str, since: date = date.min
) -> DataFrame:
    """Read the archive and parse it into the five click columns."""
    payloads_df = read_archive(spark, lake_root, since).select(
        F.col("json_line").alias("payload")
    )
    return parse_clicks(payloads_df).select(*CLICK_COLUMNS)


def read_quarantined_messages(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read the quarantined messages with their original payload bytes."""
    record = F.from_json("value", to_ddl(MESSAGE_COLUMNS), _JSON_OPTIONS)
    return _read_lines(spark, lake_root, _QUARANTINED).select(F.inline(F.array(record)))
