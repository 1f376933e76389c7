"""Tests for parsing, encoding and counting clicks. The malformed payloads are synthetic test data."""

import json
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from shoplake.operators.clicks import parse_clicks, rejection_reason
from shoplake.operators.windows import page_views, aggregate_by_window
from shoplake.plans.queries import click_publish_json
from shoplake.schemas import CLICK_COLUMNS, CLICK_FIELDS
from tests.support import assert_rows, utc_time, make_df, collect_rows, sql_rows

NULL_CLICK = (None,) * 5


def parse_payloads(spark, payloads):
    return parse_clicks(
        make_df(spark, {"payload": "binary"}, [(payload,) for payload in payloads])
    )


def test_payload_fields_are_parsed_independently(spark):
    full_payload = b'{"action": " A", "timestamp": "2025-03-03T10:00:00", "url": "/\\u00e9", "userid": 42, "eventid": "e"}'
    cases = {
        full_payload: ("e", "42", "/é", utc_time("10:00"), " A"),
        b'{"timestamp": 1740996000, "Url": "/a", "more": {"url": "/b"}}': (
            None,
            None,
            None,
            utc_time("10:00"),
            None,
        ),
        b'{"timestamp": "junk", "url": "/a"}': (None, None, "/a", None, None),
        b'{"timestamp": {"a": 1, "a": 2}, "url": "/a"}': (None, None, "/a", None, None),
        b'{"timestamp": 1740996000000000, "url": "/a"}': (None, None, "/a", None, None),
        b'{"url": {"a": 1}, "userid": ["u"], "action": "{\\"a\\":1}"}': (
            None,
            None,
            None,
            None,
            '{"a":1}',
        ),
        b'{"timestamp": "20250303T100000Z"}': (
            None,
            None,
            None,
            utc_time("10:00"),
            None,
        ),
        b'{"timestamp": "20250303T113000,25+0130"}': (
            None,
            None,
            None,
            utc_time("10:00:00.25"),
            None,
        ),
        b'{"timestamp": "2025-03-03T10"}': (None, None, None, utc_time("10:00"), None),
        b'{"timestamp": "2025-03-03T12+02:00"}': (
            None,
            None,
            None,
            utc_time("10:00"),
            None,
        ),
        b'{"timestamp": "20250303"}': NULL_CLICK,
        b'{"timestamp": 1740996000.0}': NULL_CLICK,
        b'{"timestamp": "1740996000"}': NULL_CLICK,
        b'{"url": "/a", "action": "cut': NULL_CLICK,
        b'{"url": "/a"}{"url": "/b"}': NULL_CLICK,
        b'[{"url": "/a"}]': NULL_CLICK,
        b'{"url": "/\xe9"}': NULL_CLICK,
        None: NULL_CLICK,
    }
    parsed_df = parse_payloads(spark, cases).select("payload", *CLICK_COLUMNS)
    assert {
        payload: tuple(click) for payload, *click in collect_rows(parsed_df)
    } == cases


def test_rejection_reason_reports_first_failed_check(spark):
    cases = {
        None: "no_payload",
        b"": "no_payload",
        b"null": "not_json_object",
        b"{}": "no_timestamp",
        b'{"timestamp": null, "url": "/"}': "no_timestamp",
        b'{"timestamp": ""}': "bad_timestamp",
        b'{"timestamp": true}': "bad_timestamp",
        b'{"timestamp": 0}': "no_url",
        json.dumps({"timestamp": 0, "url": "é" * 256}).encode(): "url_too_long",
        json.dumps({"timestamp": 0, "url": "é" * 255}).encode(): None,
        b'{"timestamp": 0, "url": ""}': None,
    }
    assert (
        dict(
            collect_rows(
                parse_payloads(spark, cases).select("payload", rejection_reason())
            )
        )
        == cases
    )


def test_minute_window_includes_start_and_excludes_end(spark):
    rows = [
        ("/a", utc_time("10:00")),
        ("/a", utc_time("10:00:59.999999")),
        ("/a", utc_time("10:01")),
        (None, utc_time("10:00")),
        ("/a", None),
    ]
    assert_rows(
        page_views(
            make_df(spark, {"url": "string", "event_timestamp": "timestamp"}, rows)
        ),
        [
            (utc_time("10:00"), utc_time("10:01"), "/a", 2),
            (utc_time("10:01"), utc_time("10:02"), "/a", 1),
            (utc_time("10:00"), utc_time("10:01"), None, 1),
        ],
    )


def test_sliding_windows_span_midnight_before_epoch(spark):
    rows = [(datetime(1969, 12, 31, 23, 59),), (datetime(1970, 1, 1),)]
    rows += [(datetime(1965, 1, 1, 23, 59),), (datetime(1965, 1, 2),)]
    clicks_df = make_df(spark, {"event_timestamp": "timestamp"}, rows)
    windows = collect_rows(
        aggregate_by_window(clicks_df, [], [F.count("*")], steps=5, lateness="1 minute")
    )
    assert [count for _, _, count in sorted(windows)] == [1, 2, 2, 2, 2, 1] * 2


def test_published_clicks_round_trip_through_json(spark, shops):
    published_rows = collect_rows(click_publish_json(spark, shops["odd"]))
    source_sql = "SELECT eventid, userid, url, strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), action FROM click_history"
    assert Counter(row[:-1] for row in published_rows) == Counter(
        sql_rows(shops["odd"], source_sql)
    )
    for *values, payload in published_rows:
        assert list(json.loads(payload).items()) == list(zip(CLICK_FIELDS, values))
        assert "\n" not in payload
