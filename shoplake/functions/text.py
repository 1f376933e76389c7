"""Text helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def fullmatch(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR and LF with a space so that the text can be stored as one line."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, F.lit(label)) for label, condition in conditions.items()]
    )
