"""Event-time window aggregations of clicks, for both batch and streaming."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import MINUTE, to_micros
from shoplake.schemas import CLICK_COLUMNS


def aggregate_by_window(
    clicks: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    step: timedelta = MINUTE,
    steps: int = 1,
    lateness: str | None = None,
    deduplicate: bool = False,
) -> DataFrame:
    """Aggregate clicks by window and keys into flat rows that start with `window_start` and `window_end`.

    Windows slide by `step` and last `steps * step`. Clicks without a timestamp are skipped. In a stream, `lateness`
    sets the watermark: once a window's end is that far behind the latest click, its state is evicted and late
    clicks for it are dropped. Without `lateness`, windows never close. `deduplicate` drops duplicates on all
    five click columns; the event id alone is not unique, because producers reset their counters.
    """
    events = clicks.filter("event_timestamp IS NOT NULL").withColumn(
        "_time", F.col("event_timestamp")
    )
    if steps > 1:
        # Emulate sliding windows by copying each click into the first step of every window that contains it.
        events = events.withColumn(
            "_time",
            F.explode(F.array(*[F.col("_time") - i * step for i in range(steps)])),
        )

    # Spark's watermark starts at the Unix epoch and would drop clicks at or before it, even in the first batch.
    # Shift them past the epoch by whole days for the windowing, then shift their windows back.
    events = events.withColumn(
        "_moved",
        F.make_dt_interval(F.greatest(1 - F.unix_date(F.to_date("_time")), F.lit(0))),
    )
    events = events.withColumn("_time", F.col("_time") + F.col("_moved"))
    if lateness:
        events = events.withWatermark(
            "_time", f"{lateness} {_format_interval((steps - 1) * step)}"
        )
    if deduplicate:
        # Streams deduplicate only after the shuffle. A salted first pass avoids skew from a heavily duplicated click.
        salted = events.withColumn("_salt", F.spark_partition_id()).dropDuplicates(
            [*CLICK_COLUMNS, "_time", "_salt"]
        )
        events = salted.dropDuplicates([*CLICK_COLUMNS, "_time"])

    start = F.col("window.start") - F.col("_moved")
    return (
        events.groupBy(F.window("_time", _format_interval(step)), "_moved", *keys)
        .agg(*measures)
        .select(
            start.alias("window_start"), (start + steps * step).alias("window_end"), "*"
        )
        .drop("window", "_moved")
    )


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def page_views(clicks: DataFrame) -> DataFrame:
    """Return `view_count` per minute and exact url. All actions are counted, and null urls form their own group."""
    return aggregate_by_window(clicks, ["url"], [F.count("*").alias("view_count")])
