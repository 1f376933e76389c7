"""Test every report against hand-computed results on small edge-case datasets.

The malformed lines and payloads are synthetic test data.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from math import inf, nan

import pytest

from shoplake.analytics import queries as analytics
from shoplake.catalog import QUERIES
from shoplake.quality import queries as quality
from shoplake.schemas import ADD_TO_CART, CHECKOUT, VIEW
from tests.support import utc_time, collect_rows, write_shop

MON, TUE, WED = (date(2025, 3, day) for day in (3, 4, 5))
SIGNUP_TIME = "2020-01-31 23:59:59"


def make_sales_tables(*orders: tuple, users: dict[str, tuple] = {}) -> dict:
    """Build Monday's snapshots from (user, product, amount) book orders. The default country is Avalon."""
    buyers, products = ({order[field] for order in orders} for field in (0, 1))
    return {
        "user_snapshots": [
            (MON, user, *users.get(user, (SIGNUP_TIME, "Avalon")))
            for user in buyers | set(users)
        ],
        "product_snapshots": [(MON, product, "books", 1.0) for product in products],
        "order_snapshots": [
            (MON, f"o{i}", user, product, 2, amount)
            for i, (user, product, amount) in enumerate(orders)
        ],
    }


def make_basket_tables(**baskets: str) -> dict:
    """Build sales tables from per-user basket strings, where each character is a product ID."""
    return make_sales_tables(
        *[
            (user, product, 1.0)
            for user, products in baskets.items()
            for product in products
        ]
    )


def make_click_tables(*clicks: tuple) -> dict:
    """Build click history from (user, time, url, action) tuples, with archive time equal to event time."""
    rows = [
        (i, time, f"e{i}", user, url, time, action)
        for i, (user, time, url, action) in enumerate(clicks)
    ]
    return {"click_history": rows}


def make_click_sequence(user: str, *urls: str) -> list[tuple]:
    """Build one click per URL at one-minute intervals, treating `/pay` as a checkout."""
    return [
        (user, utc_time(f"10:{minute:02}"), url, CHECKOUT if url == "/pay" else VIEW)
        for minute, url in enumerate(urls)
    ]


def make_export_tables(**files: list[str]) -> dict:
    lines = [
        (MON, f"{name}.csv", line)
        for name, content in files.items()
        for line in content
    ]
    return {"export_lines": [(i, *line) for i, line in enumerate(lines)]}


def union_tables(tables: dict, **extra_tables: list) -> dict:
    return {
        name: tables.get(name, []) + extra_tables.get(name, [])
        for name in {*tables, *extra_tables}
    }


CASES = {
    "revenue_cube": (
        make_sales_tables(
            ("u", "p", 1.005),
            ("u", "p", -3.01),
            ("v", "p", 7.0),
            users={"v": (SIGNUP_TIME, "avalon")},
        ),
        [
            ("country_category", "Avalon", "books", 2, 1, 4, -2),
            ("country_category", "avalon", "books", 1, 1, 2, 7),
            ("country", "Avalon", None, 2, 1, 4, -2),
            ("country", "avalon", None, 1, 1, 2, 7),
            ("category", None, "books", 3, 2, 6, 5),
            ("total", None, None, 3, 2, 6, 5),
        ],
    ),
    "top_products_per_market": (
        make_basket_tables(u="edcbaZ"),
        [
            ("Avalon", "books", rank, product, 1, 1)
            for rank, product in enumerate("Zabcd", 1)
        ],
    ),
    "daily_new_orders": (
        union_tables(
            make_sales_tables(("u", "p", 5.0), ("u", "p", -1.0)),
            order_snapshots=[(date(2025, 3, 1), "o0", *[None] * 4)],
        ),
        [(date(2025, 3, 1), "books", 1, 5, 5), (MON, "books", 1, -1, 4)],
    ),
    "customer_spend_deciles": (
        make_sales_tables(("b", "p", 2.0), ("a", "p", 2.0), ("c", "p", -1.0)),
        [("a", 1, 2, 1, 1), ("b", 1, 2, 2, 4), ("c", 1, -1, 3, 7)],
    ),
    "product_abc_classes": (
        make_sales_tables(
            ("u", "a", 80.0),
            ("u", "b", 15.0),
            ("u", "c", 5.0),
            ("u", "d", 0.0),
            ("u", "e", -9.0),
        ),
        [("a", 80, 0.8, "A"), ("b", 15, 0.95, "B"), ("c", 5, 1.0, "C")],
    ),
    "signup_cohort_revenue": (
        make_sales_tables(
            ("u", "p", 1.0),
            ("u", "q", 2.0),
            ("v", "p", 4.0),
            users={"v": ("2021-02-30 00:00:00", "Mu")},
        ),
        [(date(2020, 1, 1), 1, 1, 2, 3), (None, 1, 0, 1, 4)],
    ),
    "order_amount_outliers": (
        make_sales_tables(
            *[
                ("u", "p", amount)
                for amount in (6.75, 10.0, 10.0, 10.0, 11.0, 11.0, 14.0, 14.25)
            ]
        ),
        [("o0", "books", 6.75, 10, 11), ("o7", "books", 14.25, 10, 11)],
    ),
    "approx_order_quantiles": (
        make_sales_tables(*[("u", "p", amount) for amount in (4.0, 1.0, 3.0, 2.0)]),
        [
            ("Avalon", "books", percentile, 4, amount)
            for percentile, amount in ((25, 1), (50, 2), (75, 3), (95, 4), (99, 4))
        ],
    ),
    "product_price_changes": (
        {
            "product_snapshots": [
                (day, "p", None, price)
                for day, price in ((MON, 0), (TUE, inf), (WED, 0), (WED, 2))
            ]
        },
        [("p", WED, MON, 0.0, 2.0, None)],
    ),
    "orders_priced_at_arrival": (
        {
            "product_snapshots": [
                (MON, "p", None, 1),
                (TUE, "p", None, nan),
                (WED, "p", None, 3),
                (WED, "q", None, 9),
            ],
            "order_snapshots": [
                (TUE, order, None, product, None, None)
                for order, product in ("aq", "ap", "bq")
            ],
        },
        [("a", "p", TUE, MON, 1.0, 3.0), ("b", "q", TUE, None, None, 9.0)],
    ),
    "products_bought_together": (
        make_basket_tables(u="aabc", v="ab", w="a", x="d"),
        [("a", "b", 2, 3, 2, 4 / 3)],
    ),
    "frequent_product_sets": (
        make_basket_tables(u="abcd", v="abcd", w="abc", x="ab"),
        [
            ("a", "b", "c", None, product, 3, confidence)
            for product, confidence in zip("abc", (1.0, 1.0, 0.75))
        ],
    ),
    # The Jaccard similarity of buyers meets the 1/5 threshold for a and b (2/10), but not for c and d (2/11).
    "product_families": (
        make_basket_tables(
            s="ab",
            t="ab",
            u="cd",
            v="cd",
            w="c",
            **{f"{product}{i}": product for product in "ac" for i in range(8)},
        ),
        [("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1)],
    ),
    "product_conversion": (
        make_sales_tables(("u", "prod1", 1.0), ("w", "prod2", 1.0))
        | make_click_tables(
            *make_click_sequence("u", " /PRODUCT/1/?x", "/product/02"),
            *make_click_sequence("v", "product/1"),
            *make_click_sequence(None, "/product/1"),
        ),
        [("prod1", 3, 0, 2, 1, 1, 0.5), ("prod2", 0, 0, 0, 1, 0, None)],
    ),
    "customer_profiles": (
        make_sales_tables(("u", "p", 3.0), users={"idle": (None, None)})
        | make_click_tables(
            ("u", utc_time("23:59:59.999999"), None, None),
            ("u", utc_time("00:00", 1), None, None),
        ),
        [
            ("u", 1, 3, "books", 2, 2, utc_time("00:00", 1)),
            ("idle", 0, 0, None, 0, 0, None),
        ],
    ),
    "checkout_order_reconciliation": (
        {
            "order_snapshots": [
                (day, *ids, None, None, None)
                for day, ids in ((MON, "au"), (WED, "au"), (WED, "bv"))
            ]
        }
        | make_click_tables(
            *[
                (user, utc_time("00:00", day), "/", CHECKOUT)
                for user, day in zip("uuuv", (0, 1, 3, 2))
            ]
        ),
        [(WED, "u", 1, 0)],
    ),
    "top_pages_hourly": (
        make_click_tables(*make_click_sequence("u", *"kkabcdefghij")),
        [(utc_time("10:00"), 1, "k", 2, 1, 2 / 12)]
        + [
            (utc_time("10:00"), rank, url, 1, 1, 1 / 12)
            for rank, url in enumerate("abcdefghi", 2)
        ],
    ),
    "site_section_rollup": (
        make_click_tables(
            *make_click_sequence("u", " A//É/#b/c", "?q=/x"),
            *make_click_sequence(None, "/a"),
        ),
        [(MON, "/", 0, 3, 1), (MON, "/a", 1, 2, 1), (MON, "/a/É", 2, 1, 1)],
    ),
    "traffic_spikes": (
        make_click_tables(
            *[
                ("u", utc_time(time), "/", VIEW)
                for time in ["09:00"] * 60 + ["10:00", "10:01"] * 5 + ["12:00"] * 4
            ]
        ),
        [(utc_time("09:00"), "/", 60, 0), (utc_time("10:01"), "/", 5, 5)],
    ),
    "weekly_retention": (
        make_click_tables(
            ("u", utc_time("23:59:59", 6), "/", None),
            ("v", utc_time("00:00"), "/", None),
            ("u", utc_time("00:00", 14), "/", None),
        ),
        [(MON, 0, 2, 2, 1.0), (MON, 2, 2, 1, 0.5)],
    ),
    "active_users_rolling": (
        make_click_tables(
            *[
                (user, utc_time("10:00", day), "/", VIEW)
                for user, day in zip("abbc", (0, 6, 7, 28))
            ]
        ),
        [
            (MON + timedelta(day), 1, *counts)
            for day, *counts in (
                (0, 1, 1, 1),
                (6, 2, 2, 1),
                (7, 1, 2, 0),
                (28, 1, 2, 1),
            )
        ],
    ),
    "landing_page_performance": (
        make_click_tables(
            ("u", utc_time("10:00"), None, VIEW),
            ("u", utc_time("10:30"), "/", CHECKOUT),
            ("u", utc_time("11:00:01"), "/a", None),
        ),
        [(None, 1, 0, 1, 2, 1800.0), ("/a", 1, 1, 0, 1, 0.0)],
    ),
    "purchase_funnel_daily": (
        make_click_tables(
            *[
                ("tied", utc_time("10:00"), "/", action)
                for action in (VIEW, ADD_TO_CART, CHECKOUT)
            ],
            *[
                ("early", utc_time(f"10:0{minute}"), "/", action)
                for minute, action in enumerate((VIEW, CHECKOUT, ADD_TO_CART))
            ],
            ("other", utc_time("10:00"), "/", "view"),
        ),
        [(MON, 3, 2, 1, 0)],
    ),
    "burst_users": (
        make_click_tables(
            *[
                ("fast", utc_time(time), "/", VIEW)
                for time in ["10:00:00.000001"] + ["10:01"] * 29
            ],
            *[
                ("slow", utc_time(time), "/", VIEW)
                for time in ["10:00"] + ["10:01"] * 29
            ],
        ),
        [("fast", 30, utc_time("10:01"), 30, 29)],
    ),
    "checkout_attribution": (
        make_click_tables(
            *[("u", utc_time("10:00"), url, VIEW) for url in ("/promo/z", "/promo/a")],
            *[
                ("u", time, "/", CHECKOUT)
                for time in (
                    utc_time("10:00"),
                    utc_time("10:00", 7),
                    utc_time("10:00:01", 7),
                )
            ],
        ),
        [
            (2, "u", utc_time("10:00"), None, None),
            (3, "u", utc_time("10:00", 7), "/promo/a", utc_time("10:00")),
            (4, "u", utc_time("10:00:01", 7), None, None),
        ],
    ),
    "page_transitions": (
        make_click_tables(
            *make_click_sequence("u", "a", "a", None, "b", "a", "b"),
            *make_click_sequence("v", "a", "c"),
            ("v", utc_time("10:31:01"), "d", VIEW),
        ),
        [("a", "b", 2, 1, 2 / 3), ("a", "c", 1, 1, 1 / 3), ("b", "a", 1, 1, 1.0)],
    ),
    # The dangling node redistributes its score uniformly, so a = 0.075 + 0.425 b and a + b = 1.
    "page_rank": (
        make_click_tables(
            *make_click_sequence("u", "a", "b"), *make_click_sequence("v", "alone")
        ),
        [("a", 20 / 57), ("b", 37 / 57)],
    ),
    "page_click_depth": (
        make_click_tables(
            *make_click_sequence("u", "a", "c", "d"),
            *make_click_sequence("v", "z", "a", "b", "d"),
        ),
        [
            ("a", 0, None),
            ("b", 1, "a"),
            ("c", 1, "a"),
            ("d", 2, "b"),
            ("z", None, None),
        ],
    ),
    "checkout_reach_probability": (
        make_click_tables(
            *make_click_sequence("u", *"abcdefghijk", "/pay"),
            *make_click_sequence("v", "k"),
        ),
        [("a", 1, 0.0), *[(url, 1, 0.5) for url in "bcdefghij"], ("k", 2, 0.5)],
    ),
    "heavy_hitter_pages": (
        make_click_tables(
            *[
                ("u", utc_time("10:00"), url, VIEW)
                for url in ["/"] * 197 + ["/edge"] * 2 + ["/rare", None]
            ]
        ),
        [(MON, "/", 197, 200), (MON, "/edge", 2, 200)],
    ),
    "approx_page_visitors": (
        make_click_tables(
            *[
                (user, utc_time("10:00", day), "/", VIEW)
                for user, day in (("u", 0), ("u", 1), (None, 1))
            ]
        ),
        [
            ("day", MON, "/", 1, 1),
            ("day", TUE, "/", 1, 1),
            ("week", MON, "/", 2, 1),
            ("all", None, "/", 2, 1),
        ],
    ),
    "approx_audience_overlap": (
        make_click_tables(
            *[
                (user, utc_time("10:00", day), "/", VIEW)
                for user, day in zip("uvuU", (0, 0, 1, 2))
            ]
        ),
        [(MON, TUE, 2, 1), (MON, WED, 3, 0), (TUE, WED, 2, 0)],
    ),
    "csv_schema_inference": (
        make_export_tables(
            A=["", "a,b,c", "2147483647,NaN", "a,b,c", "2147483648,1,,surplus"]
        ),
        [
            (MON, "A.csv", 1, "a", "bigint", 0),
            (MON, "A.csv", 2, "b", "double", 0),
            (MON, "A.csv", 3, "c", "string", 2),
        ],
    ),
    "csv_malformed_lines": (
        make_export_tables(
            Products=['p,"x"y', "p,x", "p,x,NaN", ",,", ""], Other=['"']
        ),
        [
            (0, MON, "Products.csv", "bad_quoting", 'p,"x"y'),
            (1, MON, "Products.csv", "too_few_fields", "p,x"),
            (2, MON, "Products.csv", "bad_number", "p,x,NaN"),
        ],
    ),
    "incomplete_rows_report": (
        {
            "product_snapshots": [
                (MON, "", " ", inf),
                (MON, "p", "x", nan),
                (MON, "p", None, None),
            ]
        },
        [
            ("products", MON, "product_id", 3, 2, 0, 0),
            ("products", MON, "category", 3, 2, 1, 0),
            ("products", MON, "price", 3, 2, 2, 1),
        ],
    ),
    "snapshot_key_violations": (
        {
            "product_snapshots": [
                (MON, key, None, nan) for key in ("p", "p", "P", "", None)
            ]
            + [(TUE, "", None, 1.0)]
        },
        [("products", MON, "p", 2, 1), ("products", MON, None, 1, 1)],
    ),
    "order_loss_audit": (
        union_tables(
            make_sales_tables(
                ("u", "p", 1.0),
                ("half", "p", 1.0),
                ("u", "p", nan),
                users={"half": (SIGNUP_TIME, None)},
            ),
            order_snapshots=[
                (MON, "x", "U", "q", 1, 1.0),
                (MON, "y", "u", "q", 1, 1.0),
            ],
        ),
        [
            ("o1", "half", "p", "incomplete_user"),
            ("o2", "u", "p", "incomplete_order"),
            ("x", "U", "q", "unknown_user"),
            ("y", "u", "q", "unknown_product"),
        ],
    ),
    "click_schema_drift": (
        {
            "click_messages": [
                (0, utc_time("10:05"), b'{"url": 1, "url": "1", "URL": {"a": 1}}'),
                (1, utc_time("10:00"), b"[{}]"),
            ]
        },
        [
            (utc_time("10:00"), "url", "string", 1, utc_time("10:05"), True),
            (utc_time("10:00"), "URL", "object", 1, utc_time("10:05"), False),
        ],
    ),
    # Max event time stays at 10:06 because future-dated clicks do not advance it. The last click's window ends at 10:01.
    "click_lateness_profile": (
        {
            "click_history": [
                (i, utc_time(archived_at), None, None, None, utc_time(event_time), None)
                for i, (archived_at, event_time) in enumerate(
                    (("10:06", "10:06"), ("10:06", "23:00"), ("10:07", "10:00"))
                )
            ]
        },
        [
            (MON, delay_minutes, 3, int(delay_minutes <= 5))
            for delay_minutes in (1, 5, 15, 60, 1440)
        ],
    ),
    "click_redelivery_profile": (
        {
            "click_history": [
                (i, utc_time("10:00", i % 2), "e", *[None] * 3, action)
                for i, action in enumerate("aab")
            ]
        },
        [(MON, 2, 1, 1, 86_400.0)],
    ),
    "snapshot_delivery_report": (
        {
            "user_snapshots": [
                (day, None, None, None) for day in [MON] * 10 + [TUE] * 9 + [WED] * 8
            ]
        },
        [
            ("users", MON, 10, None, "ok"),
            ("users", TUE, 9, 10, "ok"),
            ("users", WED, 8, 9, "shrunk"),
        ]
        + [
            (name, day, 0, None, "missing")
            for name in ("products", "orders")
            for day in (MON, TUE, WED)
        ],
    ),
    "order_amendments": (
        {
            "order_snapshots": [
                (day, "o", "u", "p", quantity, 1.0)
                for day, quantity in ((MON, 1), (TUE, None), (WED, 2))
            ]
        },
        [("o", WED, MON, "quantity", 1, 2, 1.0, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    """Run the selected reports concurrently, since running them serially would leave most cores idle."""

    def run_report(name: str, shop_dir: str) -> list[tuple]:
        return collect_rows(QUERIES[name](spark, shop_dir))

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "reports" in item.fixturenames
    ]
    shop_dirs = {
        name: write_shop(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in selected_names
    }
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_report, name, shop_dir)
        for name, shop_dir in shop_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


def test_every_report_has_a_case():
    modules = analytics.__name__, quality.__name__
    assert set(CASES) == {
        name for name, query in QUERIES.items() if query.__module__ in modules
    }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(reports, name):
    def normalize_rows(rows: list[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert normalize_rows(reports[name].result()) == normalize_rows(CASES[name][1])
