"""Tests for column expressions on edge-case and malformed text. All inputs are synthetic test data."""

import csv
import io
import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions import csv_text, json_text, parsing, times, urls
from tests.support import utc_time, make_df, collect_rows

FEW_LARGE_EXAMPLES = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, {"position": "int", "value": data_type}, enumerate(values))
    return [
        result
        for _, result in sorted(
            collect_rows(df.select("position", column_fn(F.col("value"))))
        )
    ]


def assert_maps(spark, column_fn, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_read_integer_rejects_malformed_and_out_of_range_values(spark):
    invalid_cases = dict.fromkeys(
        ["2147483648", "2.5", " 1", "1\n", "1e3", "", "n/a", "٣", None]
    )
    assert_maps(
        spark,
        parsing.read_integer,
        {"+7": 7, "007": 7, "-2147483648": -(2**31), **invalid_cases},
    )


def test_read_number_accepts_only_decimal_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["12,50", "NaN", "Infinity", "1d", "0x10", " 1", ".", ""]
    )
    assert_maps(
        spark,
        parsing.read_number,
        {"1.50": 1.5, ".5": 0.5, "5.": 5.0, "-1E2": -100.0, **invalid_cases},
    )


def test_read_timestamp_accepts_only_csv_format_by_default(spark):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-29 00:00:00",
            "2025-03-03",
            "2025-03-03T10:00:00",
            "2025",
            "now",
            "junk",
        ]
    )
    assert_maps(
        spark,
        parsing.read_timestamp,
        {"2025-03-03 10:00:01": utc_time("10:00:01"), **invalid_cases},
    )


def test_read_timestamp_with_custom_pattern(spark):
    cases = {"03.03.2025 10:00": utc_time("10:00"), "junk": None}
    assert_maps(
        spark, lambda text: parsing.read_timestamp(text, "dd.MM.yyyy HH:mm"), cases
    )


def test_read_iso_timestamp(spark):
    cases = {
        "2025-03-03T10:00:00.123456": utc_time("10:00:00.123456"),
        "2025-03-03T10:00:00.123456789Z": utc_time("10:00:00.123456"),
        "2025-03-03T10:00:00+02:00": utc_time("08:00"),
        "2025-03-03T10:00:00-0530": utc_time("15:30"),
        "2025-03-03T10:00+01": utc_time("09:00"),
        "2025-03-03T10:00:00,5": utc_time("10:00:00.5"),
        **dict.fromkeys(
            [
                "2025-13-01T00:00:00",
                "2025-03-03T25:00:00",
                "10:00:00",
                "2025",
                "yesterday",
                "",
            ]
        ),
    }
    assert_maps(spark, parsing.read_iso_timestamp, cases)


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    cases = {
        utc_time("10:00:59.999999"): utc_time("10:00"),
        datetime(1969, 12, 31, 23, 59, 30): datetime(1969, 12, 31, 23, 59),
    }
    assert_maps(
        spark,
        lambda timestamp: times.floor_time(timestamp, times.MINUTE),
        cases,
        "timestamp",
    )


def test_weeks_start_on_monday(spark):
    cases = {
        utc_time("23:59", day=6): date(2025, 3, 3),
        utc_time("00:00", day=7): date(2025, 3, 10),
    }
    assert_maps(spark, times.week_start, cases, "timestamp")


def test_detects_malformed_csv_quoting(spark):
    cases = {
        'a,"b,""c""",': True,
        '""': True,
        'a,"b': False,
        '"a"b,c': False,
        'a"b': False,
        'a, "b"': False,
    }
    assert_maps(spark, csv_text.is_well_quoted, cases)


def test_split_fields_preserves_large_quoted_field(spark):
    line = '"' + 'x""' * 200_000 + '",end'
    assert evaluate(spark, csv_text.is_well_quoted, [line]) == [True]
    assert evaluate(spark, csv_text.split_fields, [line]) == [['x"' * 200_000, "end"]]


@FEW_LARGE_EXAMPLES
@given(
    records=st.lists(
        st.lists(st.text('ab ,"\\é', max_size=5), min_size=1, max_size=5), min_size=30
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, csv_text.split_fields, buffer.getvalue().splitlines())
        == records
    )


def is_valid_json_in_python(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


JSON_FRAGMENTS = [
    *"{}[],:",
    '"',
    '"a"',
    '{"a":1}',
    "[1]",
    "1",
    "01",
    "-",
    "NaN",
    "null",
    " ",
    "'",
    "\\",
]


@FEW_LARGE_EXAMPLES
@given(
    texts=st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map("".join), min_size=100
    )
)
def test_json_validity_agrees_with_python(spark, texts):
    assert_maps(
        spark,
        json_text.is_json,
        {text: is_valid_json_in_python(text) for text in texts},
    )


@pytest.mark.parametrize(
    "payload", [None, b"", b'"\xff"', b'{"a": 1}] junk', b'{"a": "raw\ttab"}']
)
def test_is_json_rejects_malformed_payloads(spark, payload):
    assert evaluate(
        spark,
        lambda value: json_text.is_json(value.cast("string")),
        [payload],
        "binary",
    ) == [False]


def test_json_type_is_detected_without_coercion(spark):
    expected_types = {
        '"1"': "string",
        "1": "number",
        "1.5e3": "number",
        "9" * 50: "number",
        "true": "boolean",
    }
    expected_types |= {
        "null": "null",
        "[]": "array",
        '{"b": 1, "b": 2}': "object",
        '1, "a": "last"': "string",
    }
    cases = {
        f'{{"a": {value}}}': type_name for value, type_name in expected_types.items()
    }
    assert_maps(
        spark,
        lambda text: json_text.json_type(json_text.parse_json_map(text)["a"]),
        cases,
    )


def test_path_segments(spark):
    cases = {
        " /A//b/ ?q=/c": ["a", "b"],
        "a#b?c": ["a"],
        "": [],
        "/É/ x": ["É", " x"],
        None: None,
    }
    assert_maps(spark, urls.path_segments, cases)


def test_extracts_product_id_from_url(spark):
    non_product_cases = dict.fromkeys(
        [
            "/product/7/reviews",
            "/product/",
            "/product/7#top",
            "/product/٣",
            "/products/7",
        ]
    )
    assert_maps(
        spark,
        urls.product_of_page,
        {"/product/7": "prod7", " / PRODUCT/007/?a=b": "prod007", **non_product_cases},
    )
