"""Partition pruning and time filters that limit a scan of an hourly partitioned table to what a micro-batch can affect."""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import HOUR, floor_time
from shoplake.schemas import Partitioning

# Maximum number of time ranges in a scan filter. Above this, the closest ranges are merged, which reads more rows.
MAX_SPANS = 16


@dataclass(frozen=True)
class Reach:
    """The hourly partitions to read and the time ranges (`spans`, in epoch microseconds) to filter them by."""

    hours: set[str]
    spans: list[tuple[int, int]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        earliest: Column,
        latest: Column,
        beyond: timedelta = timedelta(0),
    ) -> "Reach":
        """Compute the partitions and time ranges that cover each row's interval from `earliest` to `latest`.

        `beyond` extends the partitions past `latest` without widening the time ranges.
        """
        hours = F.explode(
            F.sequence(floor_time(earliest, HOUR), latest + beyond, F.lit(HOUR))
        )
        hourly_bounds = (
            df.select(
                F.unix_micros(earliest).alias("low"),
                F.unix_micros(latest).alias("high"),
                hours.alias("time"),
            )
            .groupBy("time")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .selectExpr("low", "high", Partitioning.by_hour("time").expression)
            .collect()
        )
        if not hourly_bounds:
            return cls(set(), [])
        lows, highs, partitions = zip(*sorted(hourly_bounds))
        running_max = list(accumulate(highs, max))
        gaps = sorted(
            (running_max[i - 1] - lows[i], i)
            for i in range(1, len(lows))
            if lows[i] > running_max[i - 1]
        )
        splits = [0, *sorted(i for _, i in gaps[: MAX_SPANS - 1]), len(lows)]
        return cls(
            set(partitions),
            [
                (lows[start], running_max[end - 1])
                for start, end in zip(splits, splits[1:])
            ],
        )

    def touches(self, start_col: str, end_col: str | None = None) -> Column:
        """Build a predicate for whether a timestamp, or the interval from `start_col` to `end_col`, overlaps `spans`.

        The predicate can be pushed down to a file scan.
        """
        time_ranges = [
            [F.timestamp_micros(F.lit(bound)) for bound in span] for span in self.spans
        ]
        overlaps = [
            (F.col(end_col or start_col) >= low) & (F.col(start_col) <= high)
            for low, high in time_ranges
        ]
        return reduce(or_, overlaps, F.lit(False))
