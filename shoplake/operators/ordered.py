"""Window functions for skewed keys that are too large for one task.

`Window.partitionBy(key)` sends all rows of a key to one task, and a window without a key sends the whole
table there. These functions first split the sort order into ranges of roughly equal size, run the window
within each range, and carry the required values across range boundaries. The boundaries only affect how
the work is distributed; the results are exact wherever they fall.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from itertools import groupby
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shoplake.functions.times import to_micros, micros_between
from shoplake.session import get_shuffle_partitions
from shoplake.workspace import Materializer, materialize

RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 8

# Smaller ranges are not worth the overhead of splitting.
MIN_RANGE_ROWS = 25_000


class _RangePartitioner:
    """Splits the rows of each hot key, sorted by `order`, into ranges that start at a boundary row.

    Hot keys and their boundaries are found by random sampling. The sample size scales with the number of
    shuffle partitions, not the size of the data.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        dtypes = dict(df.dtypes)
        self._rows, self._keys = df, keys
        self._position = F.struct(
            *[_to_json_safe(name, dtypes[name]).alias(name) for name in (*keys, *order)]
        )
        sort_keys = df.select(self._position.alias("position"))
        self._list_type = ArrayType(sort_keys.schema["position"].dataType)
        self.cuts = self._find_cuts(sort_keys, df.count())

    def _find_cuts(self, sort_keys: DataFrame, row_count: int) -> list[str]:
        """Return the sort keys of the boundary rows in order, as JSON strings."""
        num_ranges = min(
            get_shuffle_partitions(sort_keys.sparkSession) * RANGES_PER_TASK,
            row_count // MIN_RANGE_ROWS,
        )
        if num_ranges < 2:
            return []
        sample_df = sort_keys.sample(
            min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), seed=0
        )
        ordered = F.sort_array(F.collect_set("position"))
        serialized = F.transform(
            ordered, lambda x: F.struct(F.to_json(x), *[x[key] for key in self._keys])
        )
        samples = sample_df.agg(serialized).first()[0]
        samples_by_key = [
            [sample[0] for sample in group]
            for _, group in groupby(samples, lambda sample: sample[1:])
        ]
        return [
            boundary
            for group in samples_by_key
            for boundary in group[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
        ]

    def placed(self) -> DataFrame:
        """Add each row's sort key `_position` and range index `_home`, the number of boundaries at or before it.

        The binary search is unrolled into one projection per step, which keeps it in generated code.
        """
        df = self._rows.withColumns({"_position": self._position, "_home": F.lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoint = F.get(
                self._literal(self.cuts[(1 << bit) - 1 :: 2 << bit]), "_home"
            )
            df = df.withColumn(
                "_home",
                2 * F.col("_home")
                + F.when(midpoint <= F.col("_position"), 1).otherwise(0),
            )
        # The explode blocks predicate pushdown, which would double the size of a filter expression at each step.
        return df.withColumn("_home", F.explode(F.array("_home")))

    def is_cut(self) -> Column:
        """Return whether a row from `placed` is the boundary row that starts its range."""
        return F.get(self._literal(self.cuts), F.col("_home") - 1) == F.col("_position")

    def key_continues(self) -> Column:
        """Return whether the key of a row from `placed` continues into the next range."""
        next_boundary = F.get(self._literal(self.cuts), "_home")
        key_matches = [
            next_boundary[key].eqNullSafe(F.col("_position")[key]) for key in self._keys
        ]
        return reduce(and_, key_matches, next_boundary.isNotNull())

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(F.lit(f"[{','.join(boundaries)}]"), self._list_type)


def _to_json_safe(name: str, data_type: str) -> Column:
    if data_type == "timestamp":
        return F.unix_micros(name)
    return F.col(name).cast("binary") if data_type == "string" else F.col(name)


def with_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `next_<column>` with the values of the next row that has the same keys, like `lead`.

    `order` must be unique within a key. Each boundary row is also copied to the end of the previous range, so
    one shuffle is enough.
    """
    partitioner = _RangePartitioner(df, keys, order)
    range_id = F.col("_home")
    target_ranges = F.when(
        partitioner.is_cut(), F.array(range_id - 1, range_id)
    ).otherwise(F.array(range_id))
    window = Window.partitionBy(*keys, "_range").orderBy(*order)
    return (
        partitioner.placed()
        .withColumn("_range", F.explode(target_ranges))
        .withColumns({f"next_{name}": F.lead(name).over(window) for name in columns})
        .filter(F.col("_range") == range_id)
        .drop("_position", "_home", "_range")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregate: Callable[[str], Column],
    column: str,
    name: str,
) -> DataFrame:
    """Add `name`, the running `aggregate` of `column` per key in `order`, including the current row.

    `aggregate` is `F.sum`, `F.min` or `F.max`, and `keys` may be empty. The input is scanned several times, so pass
    a materialized DataFrame. An extra row at the start of each range carries the aggregate of the preceding ranges.
    """
    partitioner = _RangePartitioner(df, keys, order)
    partitioned = partitioner.placed().withColumns(
        {"_value": F.col(column), "_is_row": F.lit(True)}
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    if partitioner.cuts:
        across_ranges = (
            Window.partitionBy(*keys).orderBy("_home").rowsBetween(*running_frame)
        )
        carry_rows = (
            partitioned.filter(partitioner.key_continues())
            .groupBy(*keys, "_home")
            .agg(aggregate("_value").alias("_value"))
            .withColumn("_value", aggregate("_value").over(across_ranges))
            .withColumns({"_home": F.col("_home") + 1, "_is_row": F.lit(False)})
        )
        partitioned = partitioned.unionByName(carry_rows, allowMissingColumns=True)
    within_range = (
        Window.partitionBy(*keys, "_home")
        .orderBy("_is_row", *order)
        .rowsBetween(*running_frame)
    )
    return (
        partitioned.withColumn(name, aggregate("_value").over(within_range))
        .filter("_is_row")
        .select(*df.columns, name)
    )


def with_rank(df: DataFrame, measure: str, tiebreaker: str, name: str) -> DataFrame:
    """Rank all rows of a materialized DataFrame from 1, by `measure` descending and then `tiebreaker` ascending."""
    prepared = df.withColumns({"_negated": -F.col(measure), "_one": F.lit(1)})
    return with_running_aggregate(
        prepared, [], ["_negated", tiebreaker], F.sum, "_one", name
    ).drop("_negated", "_one")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based row number in `name`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `limit` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    row_id: str,
    direction: Literal["before", "after"],
    tolerance: timedelta,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add `nearest`, the closest event with the same key strictly before or after each row of `probes`.

    `nearest` is a struct of the event's columns, or null if no event is within `tolerance`. Both inputs must have
    the columns `key`, `time` and `row_id`. Ties on time are broken by the highest `row_id`. The inputs are
    unioned into one timeline to avoid a pairwise join; `materializer` writes that timeline out.
    """
    sort_time = F.unix_micros(time) * (1 if direction == "before" else -1)
    event = F.struct(
        sort_time.alias("clock"),
        F.col(row_id).alias("id"),
        F.struct(*events.columns).alias("row"),
    )
    combined = probes.withColumns(
        {"_clock": sort_time, "_is_event": F.lit(False)}
    ).unionByName(
        events.select(
            key,
            row_id,
            sort_time.alias("_clock"),
            F.lit(True).alias("_is_event"),
            event.alias("_event"),
        ),
        allowMissingColumns=True,
    )
    timeline = materializer(combined, "as-of")
    nearest_event = F.col("_found.row")
    within_tolerance = F.abs(micros_between(time, nearest_event[time])) <= to_micros(
        tolerance
    )
    return (
        with_running_aggregate(
            timeline, [key], ["_clock", "_is_event", row_id], F.max, "_event", "_found"
        )
        .filter(~F.col("_is_event"))
        .select(
            *probes.columns, F.when(within_tolerance, nearest_event).alias("nearest")
        )
    )
