"""Edge-case rows for every table. All data, including the corrupted payloads, is synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import (
    INF,
    NAN,
    answers,
    bar,
    document,
    march,
    feed_bar,
    profile,
    statement,
)

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TICKERS = [
    "",
    " PAD",
    "pad",
    "0007",
    "A/B",
    "it's",
    "x=1%20",
    "é",
    "Ａ",
    "\U0001d400",
]


def _make_price_history(ticker: str, days: int, price_change_fn) -> list[dict]:
    start_date = march(1) - timedelta(days)
    return [
        bar(
            ticker,
            start_date + timedelta(day),
            100 + price_change_fn(day),
            open_price=100.0,
            volume=100 + day,
        )
        for day in range(days)
    ]


def _make_prices() -> list[dict]:
    identical_histories = [
        row
        for name in EDGE_CASE_TICKERS
        for row in _make_price_history(name, 230, math.sin)
    ]
    return [
        *identical_histories,
        *_make_price_history("FLAT", 400, lambda day: 0.1),
        *_make_price_history("RISING", 70, lambda day: day / 7),
        *[bar("POLLED", march(2), 10.0 + poll % 7) for poll in range(20_000)],
        {},
        bar("OLD", date(1969, 12, 29), 2.0, loaded=datetime(1969, 12, 30, 12)),
        bar("OLD", date(1970, 1, 2), 1.0, loaded=datetime(1970, 1, 3)),
        bar("OLD", date(1970, 12, 28), 2.0, loaded=datetime(1970, 12, 29)),
        bar("OLD", date(1970, 12, 29), 2.5, loaded=None),
        # This wall-clock time does not exist in the test session's time zone.
        bar("EDGE", march(-200), loaded=datetime(2025, 9, 28, 3, 0)),
        bar("EDGE", march(-9), INF),
        bar("EDGE", march(-8), 5.0, open_price=-INF, high_price=INF, low_price=NAN),
        bar("EDGE", march(-7), 5.0, open_price=-0.0, volume=2**63 - 1),
        bar("EDGE", march(-6), 2.675, open_price=1.005, volume=2**63 - 1),
        bar("EDGE", march(-5), 1e15, volume=-(2**63)),
        bar("EDGE", march(-4), 1e-9, open_price=-3.0),
        bar("EDGE", march(-3), 175.0, open_price=100.0, volume=None),
        bar("EDGE", march(-2), 175.00004, open_price=100.0),
        bar("EDGE", march(-1), 5.0, open_price=NAN),
        bar("EDGE", march(-1), 5.0, open_price=None),
        bar("EDGE", march(-1), 6.0, loaded=None, _source=None),
        bar("EDGE", None),
        bar(None, march(2)),
        bar("FAR_TOO_LONG_TO_LOAD", march(2)),
    ]


def _make_profiles() -> list[dict]:
    return [
        *(
            profile(name, "Twins", 10.0**rank)
            for rank, name in enumerate(EDGE_CASE_TICKERS)
        ),
        {},
        profile("FLAT", "Flat"),
        profile("RISING", "", 299.999),
        profile("POLLED", None, None, loaded=None),
        profile("POLLED", "Twins", None, loaded=None),
        profile("EDGE", "Twins", NAN),
        profile("EDGE", "Flat", INF),
        profile("OLD", "Flat", 199_999.996, company_name="x" * 300),
    ]


def _make_statements() -> list[dict]:
    return [
        {},
        statement("EDGE", 2019, revenue=NAN, eps=NAN),
        statement("EDGE", 2019, revenue=INF),
        statement("EDGE", 2020, gross_profit=-INF, eps=INF),
        statement("EDGE", 2021, revenue=0.0, net_income=5.0),
        statement("EDGE", 2022, revenue=-1.0, period=None),
        statement("EDGE", 2022, period=None, loaded=None),
        statement("EDGE", 2022, period="fy"),
        statement("EDGE", 2022, eps=0.0),
        statement("FLAT", 2025, eps=2.0),
        statement("", 2025, eps=NAN),
    ]


def _make_price_feed() -> list[dict]:
    return [
        *(
            feed_bar(name, march(day), 0.5078125)
            for name in EDGE_CASE_TICKERS
            for day in range(-6, 12)
        ),
        feed_bar("EDGE", march(3), 0.0234375, bar_volume=-10.9, bar_high=INF),
        feed_bar("EDGE", march(4), bar_volume=2.0**63),
        feed_bar("EDGE", march(5), bar_volume=-(2.0**63)),
        feed_bar("EDGE", march(6), bar_volume=INF),
        feed_bar("EDGE", march(9), bar_time=datetime(2026, 3, 9, 23, 59, 59, 999999)),
        feed_bar("POLLED", march(-1), bar_volume=NAN),
        feed_bar("FAR_TOO_LONG_TO_LOAD", march(4)),
        feed_bar("\U0001d400" * 10, march(4)),
    ]


def _make_profile_responses() -> list[dict]:
    return answers(
        *(
            (name, 200, {"name": name, "marketCapitalization": 300})
            for name in EDGE_CASE_TICKERS
        ),
        ("EDGE", 200, '{"name": "Edge"} trailing'),
        ("EDGE", 200, [{"name": "Edge"}]),
        (
            "EDGE",
            200,
            {"name": 'a "b"\té', "marketCapitalization": "12", "ipo": "2024-2-3"},
        ),
        ("FLAT", 200, "null"),
        ("FLAT", 200, "{'name': 'Flat'}"),
        ("FLAT", 200, " {\n} "),
        ("POLLED", 200, {"about": {"name": "Nested"}, "marketCapitalization": True}),
        ("OLD", 200, {"name": "Old", "currency": "x" * 11, "ipo": "2023-02-29"}),
        ("RISING", 201, {"name": "Rising"}),
        (
            "RISING",
            200,
            {"Name": "Rising", "marketCapitalization": 2e5, "ipo": "2024-02-29\n"},
        ),
    )


def _make_statement_responses() -> list[dict]:
    reports = [
        {"date": f"{n}-12-31", "period": "FY", "revenue": n} for n in range(2018, 2025)
    ]
    return [
        *answers(
            ("EDGE", 200, [{**item, "revenue": 1} for item in reports]),
            run_date=march(1),
        ),
        *answers(
            ("EDGE", 200, [reports[0], None]),
            ("EDGE", 200, [reports[0], 7]),
            (
                "EDGE",
                200,
                [{}, *reports, {**reports[-1], "revenue": "3", "calendarYear": 2024}],
            ),
            ("FLAT", 200, [{"calendarYear": "FY2024"}]),
            ("", 200, [{"calendarYear": "FY2017"}, *reports]),
            ("OLD", 200, "[[]]"),
            ("OLD", 403, reports),
            ("RISING", 200, [{}]),
            first_id=2,
        ),
    ]


def _make_archive_objects() -> list[dict]:
    item = {"trade_date": march(-1), "close_price": 5.0, "volume": 1}
    mistyped = {
        "open_price": "NaN",
        "high_price": "1.5",
        "low_price": [1],
        "close_price": NAN,
    }
    return [
        document(
            "stock_prices/EDGE/2026-03-01.json",
            [item, {**item, "trade_date": march(-3)}],
        ),
        document(
            "stock_prices/EDGE/2026-03-02.json",
            [{**item, **mistyped, "volume": 1.5}, {}],
        ),
        document(
            "stock_prices/EDGE/2026-03-03.json", [{**item, "volume": 2**63}, item]
        ),
        document("stock_prices/EDGE/2026-03-04.json", [item, None]),
        document("stock_prices/EDGE/2026-03-05.json", item),
        document("stock_prices/EDGE/2026-02-30.json", [item]),
        document("stock_prices/EDGE/2026-03-06.json\n", [item]),
        document("stock_prices//2026-03-01.json", [item]),
        document("stock_prices/A/B/2026-03-01.json", [item]),
        document("stock_prices/Ａ/2026-03-01.json", [{**item, "note": "é"}]),
        document("Stock_prices/EDGE/2026-03-01.json", [item]),
        document(
            "company_profiles/0007/2026-03-01.json", {"market_cap": "7", "ipo_date": ""}
        ),
        document("company_profiles/0007/2026-03-02.json", [{"company_name": "Listed"}]),
        document(
            "financial_statements/EDGE/2026-03-01.json", [{"fiscal_year": 2024}, {}]
        ),
        document("financial_statements/EDGE/2026-03-02.json", []),
    ]


def write_edge_case_snapshot(source: Path, target: Path) -> str:
    """Copy a snapshot and append the edge-case rows, skewing a third of all bars to one ticker."""
    extra_tickers = [
        "EDGE",
        "FLAT",
        "OLD",
        "POLLED",
        "RISING",
        "FAR_TOO_LONG_TO_LOAD",
        "\U0001d400" * 10,
    ]
    rows_by_table = {
        "watchlist": [
            {
                "sector": "",
                "tickers": [*EDGE_CASE_TICKERS, None, *extra_tickers, *extra_tickers],
            }
        ],
        "price_feed": _make_price_feed(),
        "profile_responses": _make_profile_responses(),
        "statement_responses": _make_statement_responses(),
        "archive_objects": _make_archive_objects(),
        "raw_stock_prices": _make_prices(),
        "raw_company_profiles": _make_profiles(),
        "raw_financial_statements": _make_statements(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, target / f"{name}.parquet")
    return str(target)
