"""Mergeable, bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 slots give a standard error of about 0.8%. Low-cardinality sketches stay small and nearly exact.
LOG2_SLOTS = 14


def _hash_for_sketch(column: str) -> Column:
    """Hash values so that empty strings, which sketches would ignore, are counted. Nulls are still ignored."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def hll_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch of at most 16 KiB."""
    return F.hll_sketch_agg(_hash_for_sketch(column), LOG2_SLOTS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(sketch)


def theta_sketch(column: str) -> Column:
    """Aggregate a column into a theta sketch, which also supports intersection."""
    return F.theta_sketch_agg(_hash_for_sketch(column), LOG2_SLOTS)
