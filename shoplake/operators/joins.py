"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate maximum number of matches per shuffled row in a `blocked_join`.
BLOCK_ROWS = 64


def skew_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that is aggregated on `join_keys`.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    Spark would reuse the aggregate's partitioning and disable that optimisation, so the lookup keys are
    wrapped in an identity expression to force a new shuffle. No join hint is used:
    `lookup_df` is broadcast only if Spark measures it as small enough.
    """
    return df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in join_keys}),
        list(join_keys),
        how,
    )


def blocked_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a salted many-to-many inner join. The rows of `right_df` should be distinct.

    AQE detects skew by input size, so it would leave a key's entire Cartesian product in one task. Instead, each
    key's rows in `right_df` are hashed into blocks, and its rows in `left_df` are replicated to every block.
    """
    block_counts = right_df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("_block")
    )
    replicated = skew_lookup_join(left_df, block_counts, join_keys).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_block") - 1))
    )
    salted = skew_lookup_join(right_df, block_counts, join_keys).withColumn(
        "_block", F.pmod(F.xxhash64(*right_df.columns), "_block")
    )
    return replicated.join(salted, [*join_keys, "_block"]).drop("_block")


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows of `left_df` with a matching key in `right_df`, using null-safe equality."""
    return _filter_by_key(left_df, right_df, join_keys, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows of `left_df` with no matching key in `right_df`, using null-safe equality."""
    return _filter_by_key(left_df, right_df, join_keys, "left_anti")


def _filter_by_key(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    # Avoid renaming columns, so a DataFrame on the left of one such join and the right of another reuses its shuffle.
    join_conditions = [
        F.col(f"_rows.{key}").eqNullSafe(F.col(f"_others.{key}")) for key in join_keys
    ]
    return left_df.alias("_rows").join(right_df.alias("_others"), join_conditions, how)
