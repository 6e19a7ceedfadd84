"""Query tests on small synthetic datasets, with expected results computed by hand, not by SQL."""

from collections import Counter
from datetime import date, datetime, time

import pytest

from quotemill.catalogue import all_queries
from quotemill.session import run_concurrently
from quotemill.sources.snapshot import TABLES
from tests.rows import NAN, bag, bar, make_df, march, feed_bar, profile, statement


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a factory that writes the given rows as a snapshot and returns a query runner."""

    def write_snapshot(**tables: list):
        for name, columns in TABLES.items():
            make_df(columns, tables.get(name, [])).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return lambda query_name: all_queries()[query_name](spark, str(tmp_path))

    return write_snapshot


def evening(day: int) -> datetime:
    return datetime.combine(march(day), time(19))


def closes(ticker: str, *prices: float) -> list[dict]:
    return [bar(ticker, march(day), close) for day, close in enumerate(prices, start=1)]


def test_fact_rules_allow_returns_of_exactly_75_percent(run_on):
    prices = {
        "UP": 175.0,
        "DOWN": 25.0,
        "ROUNDED": 175.00004,
        "OVER": 175.0001,
        "UNDER": 24.9999,
    }
    rows = [
        bar(name, march(2), close, open_price=100.0) for name, close in prices.items()
    ]
    rows += [bar("NAN", march(2), NAN), bar("TINY", march(2), 0.004, volume=0)]
    rows += [bar("UNKNOWN", march(2), open_price=0.0, volume=None)]
    assert bag(
        run_on(raw_stock_prices=rows)("dq_fact_rules"), "ticker", "rule_name"
    ) == Counter(
        [
            *((name, "return_within_bounds") for name in ("OVER", "UNDER", "NAN")),
            ("TINY", "close_positive"),
            ("TINY", "volume_positive"),
        ]
    )


def test_audits_report_late_bar_and_correction(run_on):
    prices = [
        *[bar("A", march(2), loaded=evening(3))] * 2,
        bar("A", march(2), 11.0, loaded=evening(7)),
        bar("A", march(6), loaded=evening(7)),
        bar("B", march(1), loaded=evening(7)),
        bar("B", march(3), loaded=evening(7)),
        bar(None, None, loaded=None, _source="manual"),
    ]
    query = run_on(
        raw_stock_prices=prices, raw_financial_statements=[statement("A", 2024)]
    )

    # The March 7 load has delays of 5, 1, 6 and 4 days, and the fact watermark was March 2.
    assert bag(query("load_audit")) == Counter(
        [
            (march(3), "yfinance", 2, 1, 0, 1, 0),
            (march(7), "yfinance", 4, 2, 2, 6, 1),
            (None, "manual", 1, 0, 0, None, 0),
        ]
    )
    expected_drift = [("A", 4, 1, 0, march(2)), ("B", 2, 1, 1, march(1))]
    assert bag(query("fct_drift_audit")) == Counter(expected_drift)
    assert bag(query("source_freshness")) == Counter(
        [
            ("raw_stock_prices", "yfinance", 6, march(6), evening(7), 3),
            ("raw_stock_prices", "manual", 1, None, None, None),
            ("raw_financial_statements", "fmp", 1, date(2024, 12, 31), evening(3), 7),
        ]
    )


def test_max_drawdown_spans_last_peak_to_first_trough(run_on):
    prices = [*closes("A", 8, 6, 8, 4, 4, 8), *closes("B", 4, 3), *closes("C", 1, 1, 2)]
    assert bag(run_on(raw_stock_prices=prices)("max_drawdown")) == Counter(
        [
            ("A", 0.5, march(3), march(4), march(6)),
            ("B", 0.25, march(1), march(2), None),
            ("C", 0.0, None, None, None),
        ]
    )


def test_sector_index_weights_by_shares_and_excludes_splits(run_on):
    # A has 10 shares and B 50. Day 2: (120 + 500) / (100 + 1000). Day 3 excludes B's 5-for-1 split.
    query = run_on(
        raw_stock_prices=[*closes("A", 10, 12, 15), *closes("B", 20, 10, 2)],
        raw_company_profiles=[profile("A", cap=150.0), profile("B", cap=100.0)],
    )
    day2_row, day3_row = sorted(query("sector_index").collect())
    assert day2_row[2:] == pytest.approx((2, 62 / 110, 6200 / 110))
    assert day3_row[2:] == pytest.approx((1, 1.25, 7750 / 110))


def test_weight_cap_is_reapplied_after_redistribution(run_on):
    # With 20 constituents the cap is 25%. B (8.2%) reaches it only via A's redistributed excess.
    caps = {"A": 900.0, "B": 82.0, **{f"S{n}": 1.0 for n in range(18)}}
    query = run_on(
        raw_company_profiles=[profile(name, cap=cap) for name, cap in caps.items()]
    )
    weights = {
        row.ticker: row.weight for row in query("capped_index_weights").collect()
    }
    assert weights == pytest.approx(
        {**dict.fromkeys(caps, 0.5 / 18), "A": 0.25, "B": 0.25}
    )


def test_bar_at_max_date_produces_empty_load_windows(spark, run_on):
    query = run_on(
        raw_stock_prices=[bar("A", date.max, loaded=evening(-60)), bar("A", march(2))],
        price_feed=[feed_bar("A", march(9))],
        watchlist=[("any", ["A"])],
    )
    expected = {"fetch_prices": 0, "ingest_prices": 2, "daily_run": 2}
    expected |= dict.fromkeys(
        ("fct_incremental", "fct_lookback_merge", "fct_sync_schema"), 1
    )
    counts = run_concurrently(
        spark, *(lambda name=name: query(name).count() for name in expected)
    )
    assert dict(zip(expected, counts)) == expected
    for name, start in (
        ("load_windows", "shared_start"),
        ("scheduled_price_runs", "window_start"),
    ):
        assert set(bag(query(name).selectExpr(f"datediff({start}, '9999-12-31')"))) == {
            (1,)
        }
