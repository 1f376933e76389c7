"""Parse individual CSV lines with a variable number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import fullmatch

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_STRICT_FIELD = rf'(?>"{_QUOTED_CONTENT}"|[^",]*+)'


def is_well_quoted(line: Column) -> Column:
    """Return false for an unclosed quote, text after a closing quote, or a quote inside an unquoted field."""
    return ~line.contains('"') | fullmatch(
        line, rf"{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+"
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted, untrimmed fields. An unclosed quote consumes the rest of the line."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf',((?:"{_QUOTED_CONTENT}"?)?[^,]*+)')
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
