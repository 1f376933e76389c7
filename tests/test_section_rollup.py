"""Test that the section rollup scales its partition count with click volume and counts distinct visitors."""

import re

from pyspark.sql import functions as F

from shoplake.analytics.traffic import build_section_rollup
from tests.support import assert_rows, utc_time, make_df


def test_visitor_shuffle_partitions_scale_with_click_count(spark, capsys):
    def get_min_shuffle_partitions(click_count: int) -> int:
        columns = {
            "userid": F.col("id").cast("string"),
            "url": F.concat(F.lit("/product/"), "id"),
        }
        clicks = spark.range(click_count).withColumns(
            columns | {"event_timestamp": F.timestamp_millis("id")}
        )
        build_section_rollup(clicks).explain()
        return min(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(.*userid.*, (\d+)\)",
                    capsys.readouterr().out,
                ),
            )
        )

    assert get_min_shuffle_partitions(1_000_000_000) > 9 * get_min_shuffle_partitions(
        100_000_000
    )


def test_counts_distinct_daily_visitors_across_hours_and_url_variants(spark):
    rows = [
        (user, url, utc_time(f"{hour:02}:00", day))
        for user in ("u", "U", None)
        for url in ("/a/b", "A//b?q", "/a/c")
        for hour in range(24)
        for day in (0, 1)
    ]
    clicks = make_df(
        spark,
        {"userid": "string", "url": "string", "event_timestamp": "timestamp"},
        rows,
    )
    sections = [
        ("/", 0, 216, 2),
        ("/a", 1, 216, 2),
        ("/a/b", 2, 144, 2),
        ("/a/c", 2, 72, 2),
    ]
    assert_rows(
        build_section_rollup(clicks),
        [
            (utc_time("00:00", day).date(), *section)
            for day in (0, 1)
            for section in sections
        ],
    )
