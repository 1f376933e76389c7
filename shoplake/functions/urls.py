"""URL path parsing helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import ascii_lower, fullmatch


def path_segments(url: Column) -> Column:
    """Split a URL path into non-empty, ASCII-lowercased segments, stripping the query, fragment and outer spaces."""
    path = F.trim(F.substring_index(F.substring_index(url, "?", 1), "#", 1))
    return F.array_remove(F.split(ascii_lower(path), "/"), "")


def product_of_page(url: Column) -> Column:
    """Extract the product ID from a product page URL (`/product/7` gives `prod7`), or null for other pages."""
    path = F.btrim(F.substring_index(url, "?", 1), F.lit(" /"))
    return F.when(
        fullmatch(path, r"(?i)product/\d++"),
        F.concat(F.lit("prod"), F.substring_index(path, "/", -1)),
    )
