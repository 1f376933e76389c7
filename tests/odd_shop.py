"""Synthetic edge-case dataset for a small shop. All rows, including the corrupt ones, are test data.

The data is skewed: `user1`, `prod1` and `/home` each account for about a third of the rows that reference
a user, product or page.
"""

import json
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from shoplake.schemas import ACTIONS, CATEGORIES, ORDERS_CSV, PRODUCTS_CSV, USERS_CSV
from tests.support import utc_time

SNAPSHOT_DATES = [date(2025, 3, day) for day in (4, 5, 8)]
LONGEST = "\N{SHOPPING TROLLEY}" * 255
TOO_LONG = "x" * 255 + " "
COUNTRIES = [
    "Avalon",
    "avalon",
    "Avalon ",
    " ",
    "",
    'Isle, "North"',
    "Mü\\",
    "two\r\nlines",
    LONGEST,
    TOO_LONG,
    None,
]
URLS = [
    *["/home"] * 12,
    *[
        "/home ",
        "/HOME",
        "home/",
        "",
        " ",
        "/café",
        "/café",
        "/￿",
        "/a//b/#top",
        '/search?q="a/b"\n',
    ],
    *[
        "/product/1",
        "/product/2?ref=x",
        " PRODUCT/3/ ",
        "/product/04",
        "/promo/a",
        "/promo/b",
        "/PROMO/c",
    ],
    *["/checkout", LONGEST, TOO_LONG, None],
]

_CSV_FILES = {
    "Users.csv": [
        "",
        USERS_CSV.header,
        "user1,2020-01-01 00:00:00,Avalon",
        'user2,2021-02-03 04:05:06,"Isle, ""North"""',
        "user3,junk, ",
        "user4,2021-02-30 00:00:00,Mü\\,surplus",
        "user5,2022-01-01 00:00:00,",
        'user6,2022-01-01 00:00:00,""',
        "user7,2022-01-01 00:00:00",
        *["user8,2022-01-01 00:00:00,Avalon"] * 2,
        USERS_CSV.header,
        'user9,2022-01-01 00:00:00,"Unclosed, ',
        'user10,2022-01-01 00:00:00,In"side',
        f"user11,2022-01-01 00:00:00,{LONGEST}",
        f"user12,2022-01-01 00:00:00,{TOO_LONG}",
        "#user13,2022-01-01 00:00:00,Avalon",
        "   ",
    ],
    "Products.csv": [
        PRODUCTS_CSV.header,
        *[
            "prod1,books,1.005",
            "prod2,sports,99999999.994",
            "prod3,sports,99999999.995",
            "prod4,books,NaN",
        ],
        *[
            'prod5,books,"12,50"',
            "prod6,books,1e2",
            "prod7,,5",
            "prod8,books,-.5",
            '"prod9"x,books,n/a',
        ],
    ],
    "Orders.csv": [
        ORDERS_CSV.header,
        *[f"ord_u{i},user{i},prod1,1,2.675" for i in range(1, 14)],
        *[f"ord_p{i},user1,prod{i},-3,0" for i in range(1, 9)],
        *[
            "ord_a,user1,prod1,2.5,1",
            "ord_b,user1,prod1,2147483648,1",
            "ord_c,user1,prod1,+2147483647,-0.005",
        ],
        *[
            "ord_d,user1,prod1,1,1",
            "ord_d,user2,prod1,1,1",
            "ord_e,user1,prod1,1,1",
            "ord_e,nobody,prod1,1,1",
        ],
        *[
            "ord_f,#user13,prod1,1,1",
            "ord_g,User1,prod1,1,1",
            "ord_h,user1,prod1,1,100000000",
            ",,,,",
        ],
    ],
    "Returns.csv": [
        "a,b,c,d,e",
        "1,9999999999,1,2020-01-01 00:00:00",
        "-2,1,99999999999999999999,",
    ],
    "odd name [1]*%20+{é}.csv": ["only,a header"],
    "_draft 10:30.csv": ["text", "carriage\rreturn", "line\nfeed", ""],
    ".a%3Ab.csv": ['n,N,,"x.`y"', "+1,-0.0,NaN,a", "01,0,NaN,A", "2,1e0,,a"],
    "Orders.CSV": ["skipped"],
    "old/Users.csv": ["skipped"],
    "old": ["skipped"],
    "../outside.csv": ["skipped"],
}

_EDGE_CASE_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"{}",
        b"null",
        b"42",
        b'"text"',
        b"not json",
        b'{"url": "/cut',
        b'{"url": "/\xff\xfe"}',
    ],
    b'[{"url": "/in-array", "timestamp": "2025-03-03T22:00:00"}]',
    b'{"url": "/trailing", "timestamp": "2025-03-03T22:00:00"} junk',
    b'{"url": "/one", "timestamp": "2025-03-03T22:00:00"},{"url": "/two"}',
    b"{'url': '/single-quoted', 'timestamp': '2025-03-03T22:00:00'}",
    b'{\r\n"timestamp":\n"2025-03-03T22:00:00Z", "url": "/caf\\u00e9", "userid": 42, "extra": {"url": "/nested"}}',
    b'{"URL": "/wrong-case", "timestamp": "2025-03-04T00:00:00.5+02:00", "tags": [1], "ok": true, "n": "1", "": 1.5}',
    b'{"url": "/epoch", "timestamp": 1741039200, "action": null, "twice": 1, "twice": "s"}',
    b'{"url": "/quoted-epoch", "timestamp": "1741039200"}',
    b'{"url": "/fraction", "timestamp": 1741039200.5}',
    b'{"url": "/no-such-day", "timestamp": "2025-02-30T00:00:00"}',
    b'{"url": "/no-time", "timestamp": null}',
    b'{"url": "/old-clock", "timestamp": "1969-12-31T23:58:30"}',
    b'{"url": "/zero", "timestamp": 0}',
    b'{"schema_version": 2, "device": {"kind": "tv"}, "tags": ["a", "b,c"], "consent": false, "scroll": 1e-1}',
    b'{"schema_version": 2147483648, "device": {"kind": 7}, "tags": [], "consent": "true", "scroll": 3}',
    b'{"schema_version": "2", "device": "tv", "tags": ["a", null], "consent": 1, "scroll": "0.5"}',
    b'{"schema_version": 2.0, "device": {"Kind": "tv"}, "tags": "a", "consent": null, "scroll": true}',
]


def _random_skewed_id(draw: Random, prefix: str, max_id: int) -> str:
    return f"{prefix}{1 if draw.random() < 1 / 3 else draw.randint(2, max_id)}"


def _maybe_edge_case(draw: Random, default, *edge_cases):
    return draw.choice(edge_cases) if draw.random() < 0.08 else default


def _with_duplicates(draw: Random, rows: list[tuple]) -> list[tuple]:
    return rows + draw.sample(rows, len(rows) // 25)


def _with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(3 * i, *row) for i, row in enumerate(rows)]


def export_lines() -> list[tuple]:
    previous_export = [
        (date(2025, 3, 9), "Users.csv", line)
        for line in (USERS_CSV.header, "user1,2020-01-01 00:00:00,Old")
    ]
    return _with_row_ids(
        previous_export
        + [
            (date(2025, 3, 10), name, line)
            for name in _CSV_FILES
            for line in _CSV_FILES[name]
        ]
    )


def user_snapshots(draw: Random) -> list[tuple]:
    rows = []
    for day in SNAPSHOT_DATES:
        for i in range(2, 40):
            signup = _maybe_edge_case(
                draw,
                f"202{i % 3}-01-31 23:59:59",
                None,
                "junk",
                "2021-02-30 00:00:00",
                "",
            )
            country = (
                COUNTRIES[i % len(COUNTRIES)]
                if i > 20
                else _maybe_edge_case(draw, "Avalon", *COUNTRIES)
            )
            rows.append(
                (
                    day,
                    _maybe_edge_case(draw, f"user{i}", None, "", "user39"),
                    signup,
                    country,
                )
            )
    return _with_duplicates(draw, rows) + [
        (day, "user1", "2020-01-01 00:00:00", "Avalon") for day in SNAPSHOT_DATES
    ]


def product_snapshots(draw: Random) -> list[tuple]:
    rows = []
    for day in [date(2025, 3, 3), *SNAPSHOT_DATES[1:]]:
        for i in range(2, 25):
            category = _maybe_edge_case(
                draw, CATEGORIES[i % len(CATEGORIES)], None, "Books", " "
            )
            price = _maybe_edge_case(
                draw, draw.choice([9.99, 9.99, 1.005, 0.0]), None, nan, inf, -1.0, 1e8
            )
            rows.append(
                (
                    day,
                    _maybe_edge_case(draw, f"prod{i}", None, "prod24"),
                    category,
                    price,
                )
            )
    return _with_duplicates(draw, rows) + [
        (day, "prod1", "books", 5.0) for day in SNAPSHOT_DATES
    ]


def order_snapshots(draw: Random) -> list[tuple]:
    orders = [
        (
            _random_skewed_id(draw, "user", 41),
            _random_skewed_id(draw, "prod", 26),
            draw.randint(500, 520) / 100,
        )
        for _ in range(300)
    ]
    rows = [
        (
            day,
            _maybe_edge_case(
                draw, f"ord_{order_index}", None, "ord_0", TOO_LONG + str(order_index)
            ),
            _maybe_edge_case(draw, user_id, None, "USER1", "user2"),
            _maybe_edge_case(draw, product_id, None, "prod04"),
            _maybe_edge_case(draw, 2, None, 0, -1, 2**31 - 1),
            _maybe_edge_case(
                draw, amount, None, nan, -inf, -700.0, 2.675, 99999999.99, 99999999.995
            ),
        )
        for snapshot_index, day in enumerate(SNAPSHOT_DATES)
        for order_index, (user_id, product_id, amount) in enumerate(
            orders[: 200 + 50 * snapshot_index]
        )
    ]
    return _with_duplicates(draw, rows)


def _generate_clicks(
    draw: Random, count: int, start_times: list[datetime]
) -> list[tuple]:
    """Generate (arrival_time, event_id, user_id, url, event_time, action) rows.

    Timestamps cluster at 10-minute intervals, so ties and boundary values are common.
    """
    rows = []
    for _ in range(count):
        base_time = draw.choice(start_times) + timedelta(
            minutes=10 * draw.randrange(15), microseconds=draw.choice([0, 0, 1, -1])
        )
        arrival_time = base_time + timedelta(
            seconds=draw.choice([1, 1, 1, -45, 120, 121, 3600])
        )
        event_time = _maybe_edge_case(
            draw,
            base_time,
            None,
            base_time - timedelta(days=7),
            base_time.replace(year=1965),
        )
        user_id = _maybe_edge_case(
            draw, _random_skewed_id(draw, "user", 12), None, "", "USER1"
        )
        action = _maybe_edge_case(draw, draw.choice(ACTIONS), None, "view", "CHECKOUT")
        rows.append(
            (
                arrival_time,
                _maybe_edge_case(draw, f"evt{draw.randrange(50)}", None),
                user_id,
                draw.choice(URLS),
                event_time,
                action,
            )
        )
    return rows


def click_messages(draw: Random) -> list[tuple]:
    rows = [
        (arrival_time, payload)
        for arrival_time in (utc_time("22:00:01"), utc_time("00:30", day=1))
        for payload in _EDGE_CASE_PAYLOADS
    ]
    for arrival_time, event_id, user_id, url, event_time, action in _with_duplicates(
        draw, _generate_clicks(draw, 300, [utc_time("22:01")])
    ):
        fields = dict(
            eventid=event_id,
            userid=user_id,
            url=url,
            timestamp=event_time and event_time.isoformat(),
            action=action,
        )
        rows.append(
            (
                arrival_time,
                json.dumps(fields, ensure_ascii=draw.random() < 0.5).encode(),
            )
        )
    return _with_row_ids(draw.sample(rows, len(rows)))


def clock_fault_messages(draw: Random) -> list[tuple]:
    clock_skews = [
        timedelta(minutes=1, microseconds=offset) for offset in (-1, 0, 1)
    ] + [timedelta(days=days) for days in (3, 365)]
    future_messages = [
        (
            arrival_time,
            json.dumps(
                {"url": "/ahead", "timestamp": (arrival_time + skew).isoformat()}
            ).encode(),
        )
        for arrival_time in (utc_time("22:59:59"), utc_time("23:30"))
        for skew in clock_skews
    ]
    return _with_row_ids([row[1:] for row in click_messages(draw)] + future_messages)


def click_history(draw: Random) -> list[tuple]:
    rows = _generate_clicks(
        draw, 900, [utc_time("23:00", day) for day in (0, 1, 2, 4, 7, 14, 28, 29)]
    )
    for user_id, event_count, interval_seconds in (
        ("script", 70, 1),
        ("just-fast", 30, 2),
        ("just-slow", 40, 2.1),
    ):
        event_times = [
            utc_time("09:59:30") + timedelta(seconds=interval_seconds * i)
            for i in range(event_count)
        ]
        rows += [
            (utc_time("10:05"), "evt1", user_id, "/home", event_time, "view_item")
            for event_time in event_times
        ]
    # A single two-day session whose events arrive out of order.
    for i in range(100):
        event_time = utc_time("12:00") + timedelta(minutes=30 * i)
        rows.append(
            (
                utc_time("12:00", draw.choice([3, 15, 29])),
                "evt1",
                "night-owl",
                f"/deep/{i // 20}",
                event_time,
                None,
            )
        )
    rows.append(
        (utc_time("10:05"), "evt1", "user2", "/home", datetime(2099, 1, 1), "checkout")
    )
    rows += [(utc_time("23:00", day=29), *row[1:]) for row in draw.sample(rows, 40)]
    return _with_row_ids(draw.sample(rows, len(rows)))


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows for every raw table, keyed by table name."""
    generators = (
        user_snapshots,
        product_snapshots,
        order_snapshots,
        click_messages,
        clock_fault_messages,
        click_history,
    )
    return {
        "export_lines": export_lines(),
        **{generator.__name__: generator(Random(seed)) for generator in generators},
    }
