"""Parsing and serialisation of click messages, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json_text import (
    json_integer,
    json_string,
    parse_json_map,
    with_json_object,
)
from shoplake.functions.parsing import from_epoch_seconds, read_iso_timestamp
from shoplake.functions.text import first_matching_label
from shoplake.functions.times import ISO_TIMESTAMP_FORMAT
from shoplake.schemas import CLICK_FIELDS, MAX_TEXT_LENGTH


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Add the five click columns, parsed from `payload`. No rows are dropped.

    Field names are case-sensitive, unknown fields are ignored, and nested objects or arrays become null. The timestamp
    is ISO 8601 or integer epoch seconds, and null if unparseable. A payload that is not a UTF-8 JSON object
    yields five nulls. `is_object` and `has_timestamp` distinguish these cases.
    """
    parsed = with_json_object(
        messages, "_fields", F.col("payload").cast("string"), CLICK_FIELDS
    )
    with_raw_timestamp = parsed.withColumn(
        "_time_text", F.col("_fields.timestamp").cast("string")
    )
    epoch_timestamp = from_epoch_seconds(json_integer(F.col("_fields.timestamp")))
    click = F.struct(
        *map(_null_if_nested, ("eventid", "userid", "url")),
        F.coalesce(read_iso_timestamp(F.col("_time_text")), epoch_timestamp).alias(
            "event_timestamp"
        ),
        _null_if_nested("action"),
        F.isnotnull("_fields").alias("is_object"),
        F.isnotnull("_time_text").alias("has_timestamp"),
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the payload.
    return with_raw_timestamp.select(*messages.columns, F.inline(F.array(click)))


def _null_if_nested(name: str) -> Column:
    """Return the field, or null if nested. Nested values parse as JSON text, so recheck values starting with { or [."""
    text = F.col(f"_fields.{name}")
    reparsed = json_string(parse_json_map(F.col("payload").cast("string"))[name])
    return (
        F.when(text.startswith("{") | text.startswith("["), reparsed)
        .otherwise(text)
        .alias(name)
    )


def rejection_reason() -> Column:
    """Return the reason a parsed message is rejected from the page-view fact table, or null if it is valid."""
    return first_matching_label(
        {
            "no_payload": F.coalesce(F.octet_length("payload"), F.lit(0)) == 0,
            "not_json_object": ~F.col("is_object"),
            "no_timestamp": ~F.col("has_timestamp"),
            "bad_timestamp": F.isnull("event_timestamp"),
            "no_url": F.isnull("url"),
            "url_too_long": F.length("url") > MAX_TEXT_LENGTH,
        }
    )


def click_to_json() -> Column:
    """Serialise the click columns as single-line JSON, preserving null fields and microsecond precision."""
    timestamp = F.date_format("event_timestamp", ISO_TIMESTAMP_FORMAT).alias(
        "timestamp"
    )
    fields = [
        timestamp if name == "timestamp" else F.col(name) for name in CLICK_FIELDS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
