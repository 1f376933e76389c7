"""Strict JSON parsing with `from_json`.

On its own, `from_json` stops after the first value and so accepts `{"a": 1} junk`. To reject trailing content,
the text is wrapped in an array with a random sentinel as the second element. The sentinel is parsed at that
index only if the text is exactly one JSON value, so validation needs no second parse.
"""

import json
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.schemas import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = secrets.token_hex(8)

# Maps non-numeric Spark variant types to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _wrap_with_sentinel(text: Column, value: object) -> Column:
    return F.concat(
        F.lit("["), F.try_validate_utf8(text), F.lit(f",{json.dumps(value)}]")
    )


def is_json(text: Column) -> Column:
    """Check whether the text is valid UTF-8 and exactly one JSON value of any type. Never returns null."""
    return F.get(
        F.from_json(
            _wrap_with_sentinel(text, _SENTINEL), "array<string>", _STRICT_JSON_OPTIONS
        ),
        1,
    ).eqNullSafe(_SENTINEL)


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Parse the given top-level fields into the struct `output_col`, null unless `text` is one UTF-8 JSON object.

    The first field must be a string, because it holds the sentinel.
    """
    first_field = next(iter(fields))
    parsed = F.from_json(
        _wrap_with_sentinel(text, {first_field: _SENTINEL}),
        f"array<struct<{to_ddl(fields)}>>",
        _STRICT_JSON_OPTIONS,
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col,
        F.when(F.get(output_col, 1)[first_field] == _SENTINEL, F.get(output_col, 0)),
    )


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a map of variants, or null for any other input. Duplicate keys keep the last value."""
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_map = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    return F.coalesce(
        F.try_element_at(
            type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
        ),
        F.lit("number"),
    )


def json_integer(value: Column) -> Column:
    """Extract a JSON integer from a variant. Other values, such as `"12"` or `1.5`, return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant. Other values return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
