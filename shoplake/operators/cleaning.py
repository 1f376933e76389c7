"""Column name normalisation and missing value handling."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Rename columns to snake case, e.g. `user id` to `user_id`. Raise `ValueError` if the new names collide."""
    names = [re.sub(r"\W+", "_", name.strip()).lower() for name in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Columns {rows.columns} collide in snake case")
    return rows.toDF(*names)


def missing_value_flags(rows: DataFrame) -> dict[str, Column]:
    """Return a flag per column that is true for null or NaN. Blank strings do not count as missing."""
    return {
        name: (
            F.isnull(name) | F.isnan(name)
            if data_type in ("float", "double")
            else F.isnull(name)
        )
        for name, data_type in rows.dtypes
    }


def is_complete(rows: DataFrame) -> Column:
    """Return a predicate for rows with no missing values, matching `drop_incomplete`."""
    return ~F.array_contains(F.array(*missing_value_flags(rows).values()), True)


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return filter_not_null(rows, *rows.columns)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    float_cols = {
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    }
    predicates = [f"`{name}` IS NOT NULL" for name in columns]
    predicates += [f"NOT isnan(`{name}`)" for name in columns if name in float_cols]
    return rows.filter(" AND ".join(predicates))
