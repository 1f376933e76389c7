"""Page traffic reports. Every action counts as a view, and redelivered events are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.times import HOUR, MINUTE, floor_time
from shoplake.functions.urls import path_segments
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.ordered import top_per_group
from shoplake.workspace import materialize

# Dimensions of the count-min sketch used by `find_heavy_hitters`.
SKETCH_DEPTH = 3
SKETCH_WIDTH = 2048

# Approximate upper bound on the number of clicks per task in `build_section_rollup`.
CLICKS_PER_TASK = 400_000


def get_top_pages(clicks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most viewed pages per hour, with their peak views per minute and share of the hour's views."""
    views = filter_not_null(clicks, "url", "event_timestamp")
    hourly_counts = (
        views.groupBy(floor_time("event_timestamp", MINUTE).alias("minute"), "url")
        .count()
        .groupBy(floor_time("minute", HOUR).alias("hour_start"), "url")
        .agg(
            F.sum("count").alias("view_count"),
            F.max("count").alias("peak_minute_views"),
        )
    )
    hourly_pages = materialize(hourly_counts, "hourly-pages")
    hourly_totals = hourly_pages.groupBy("hour_start").agg(
        F.sum("view_count").alias("hour_total")
    )
    ranked = top_per_group(
        hourly_pages,
        ["hour_start"],
        [F.desc("view_count"), "url"],
        limit,
        "page_position",
    )
    share = (F.col("view_count") / F.col("hour_total")).alias("hour_share")
    return ranked.join(hourly_totals, "hour_start").select(
        "hour_start", "page_position", "url", "view_count", "peak_minute_views", share
    )


def build_section_rollup(clicks: DataFrame) -> DataFrame:
    """Count daily views and distinct visitors for every URL path prefix, including the root.

    Sections are aggregated by visitor and hour to reduce skew from highly active visitors, then by visitor and day.
    Spark would size partitions by shuffle bytes, but these aggregations use far more memory than that, so the
    partition count is derived from the click count instead. `clicks` is scanned twice, so pass a materialized table.
    """
    num_partitions = max(
        clicks.sparkSession.sparkContext.defaultParallelism,
        clicks.count() // CLICKS_PER_TASK + 1,
    )
    event_date = F.to_date("event_timestamp").alias("event_date")
    hour = F.hour("event_timestamp").alias("hour")
    section_path = F.concat(
        F.lit("/"), F.array_join(F.slice("segments", 1, F.col("depth")), "/")
    )
    hourly_counts = (
        filter_not_null(clicks, "url", "event_timestamp")
        .select(event_date, hour, "userid", "url")
        .repartition(num_partitions, "event_date", "hour", "userid")
        .withColumn("segments", path_segments(F.col("url")))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("segments"))))
        .groupBy(
            "event_date", "hour", "userid", section_path.alias("section_path"), "depth"
        )
        .count()
    )
    return (
        hourly_counts.repartition(
            num_partitions, "event_date", "section_path", "userid"
        )
        .groupBy("event_date", "section_path", "depth", "userid")
        .agg(F.sum("count").alias("count"))
        .groupBy("event_date", "section_path", "depth")
        .agg(
            F.sum("count").alias("view_count"), F.count("userid").alias("visitor_count")
        )
    )


def detect_traffic_spikes(
    clicks: DataFrame, min_views: int = 5, spike_factor: int = 5
) -> DataFrame:
    """Find minutes in which a page's views reach `min_views` and exceed `spike_factor` times its prior-hour mean.

    The window runs over pre-aggregated counts, so even the most viewed page has at most one row per minute.
    """
    minute = floor_time("event_timestamp", MINUTE).alias("window_start")
    minute_counts = (
        filter_not_null(clicks, "url", "event_timestamp")
        .groupBy(minute, "url")
        .agg(F.count("*").alias("view_count"))
    )
    previous_hour_window = (
        Window.partitionBy("url")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-3600, -1)
    )
    views = F.col("view_count")
    previous_hour_views = F.col("previous_hour_views")
    with_baseline = minute_counts.withColumn(
        "previous_hour_views",
        F.coalesce(F.sum(views).over(previous_hour_window), F.lit(0)),
    )
    return with_baseline.filter(
        (views >= min_views) & (60 * views > spike_factor * previous_hour_views)
    )


def find_heavy_hitters(clicks: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find pages with at least `min_percent` percent of an archive date's views, without counting every URL.

    The first pass builds a fixed-size count-min sketch per day. The sketch never underestimates, so a page can be a
    heavy hitter only if all its cells reach the threshold. The second pass counts only those candidates, exactly.
    """
    hash_buckets = [
        F.pmod(F.xxhash64(F.lit(row), "url"), SKETCH_WIDTH)
        for row in range(SKETCH_DEPTH)
    ]
    cells = F.array(
        *[row * SKETCH_WIDTH + bucket for row, bucket in enumerate(hash_buckets)]
    )
    views = filter_not_null(clicks, "url").select(
        F.to_date("archived_at").alias("archive_date"), "url", cells.alias("cells")
    )
    day_total = (
        F.sum("count").over(Window.partitionBy("archive_date")) / SKETCH_DEPTH
    ).cast("bigint")
    meets_threshold = 100 * F.col("count") >= min_percent * F.col("day_total")
    heavy_cells = (
        views.select("archive_date", F.explode("cells").alias("cell"))
        .groupBy("archive_date", "cell")
        .count()
        .withColumn("day_total", day_total)
        .filter(meets_threshold)
        .groupBy("archive_date", "day_total")
        .agg(F.collect_list("cell").alias("heavy_cells"))
    )
    candidates = views.join(materialize(heavy_cells, "heavy-cells"), "archive_date")
    for row in range(SKETCH_DEPTH):
        candidates = candidates.filter(
            F.array_contains("heavy_cells", F.col("cells")[row])
        )
    heavy_hitters = (
        candidates.groupBy("archive_date", "url", "day_total")
        .count()
        .filter(meets_threshold)
    )
    return heavy_hitters.select(
        "archive_date", "url", F.col("count").alias("view_estimate"), "day_total"
    )
