"""Tests for the price, profile and statement loads: storage, archiving, quarantine, reporting and recovery."""

from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest

from quotemill.plans.companies import load_profiles, load_statements
from quotemill.plans.load_report import LOAD_REPORT
from quotemill.plans.prices import REJECTED_BARS, backfill, catch_up, load_prices
from quotemill.run import Run
from quotemill.sources.archive import Archive
from quotemill.sources.documents import (
    COMPANY_PROFILES,
    FINANCIAL_STATEMENTS,
    STOCK_PRICES,
)
from quotemill.sources.live import LivePriceFeed
from quotemill.sources.providers import NO_WAIT_POLICY, PriceAnswers
from quotemill.warehouse.layout import (
    RAW_COMPANY_PROFILES,
    RAW_FINANCIAL_STATEMENTS,
    RAW_STOCK_PRICES,
)
from tests import rows
from tests.faults import Crash, crash_during_append
from tests.rows import (
    EARLIER_RUN_AT,
    NAN,
    RUN,
    RUN_AT,
    bag,
    bar,
    bars,
    feed,
    march,
    feed_bar,
    tickers,
)


def closes(warehouse) -> Counter:
    return bag(
        warehouse.table(RAW_STOCK_PRICES).read(), "ticker", "trade_date", "close_price"
    )


def reported(warehouse) -> Counter:
    return bag(
        warehouse.table(LOAD_REPORT).read(), "ticker", "status", "reason", "rows_loaded"
    )


def test_initial_price_load_covers_two_years_and_accounts_for_every_bar(warehouse):
    price_feed = feed(
        feed_bar("A", date(2024, 3, 9)),
        feed_bar("A", date(2024, 3, 10)),
        feed_bar("A", march(9)),
        feed_bar("A", march(9)),
        feed_bar("A", march(10)),
        feed_bar("B", march(9), bar_volume=NAN),
        feed_bar("ELEVEN_LONG", march(9)),
        feed_bar("UNWATCHED", march(9)),
    )
    watchlist_df = tickers("A", "B", "ELEVEN_LONG", "SILENT")
    result = load_prices(warehouse, price_feed, watchlist_df, RUN)
    rerun_result = load_prices(warehouse, price_feed, watchlist_df, RUN)

    assert (result.tickers_loaded, result.rows_loaded, result.rows_rejected) == (
        1,
        3,
        2,
    )
    assert (rerun_result.resumed_after, rerun_result.rows_loaded) == (march(9), 0)
    expected = Counter({("A", date(2024, 3, 10), 10.0): 1, ("A", march(9), 10.0): 2})
    archived_df = Archive(warehouse, STOCK_PRICES).read(RUN.run_date)
    assert (
        closes(warehouse)
        == bag(archived_df, "ticker", "trade_date", "close_price")
        == expected
    )
    assert bag(warehouse.table(REJECTED_BARS).read(), "ticker") == {
        ("B",): 1,
        ("ELEVEN_LONG",): 1,
    }
    assert reported(warehouse) == Counter(
        [
            ("A", "loaded", None, 3),
            ("B", "rejected", "unusable_volume", 0),
            ("ELEVEN_LONG", "rejected", "ticker_too_long", 0),
            ("SILENT", "empty", None, 0),
        ]
    )


def test_daily_load_does_not_rewrite_existing_files(warehouse):
    files_before = set(
        warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(2)))).inputFiles()
    )
    load_prices(warehouse, feed(feed_bar("A", march(3))), tickers("A"), RUN)
    assert files_before < set(warehouse.table(RAW_STOCK_PRICES).read().inputFiles())


def test_empty_fetch_leaves_table_and_archive_unchanged(warehouse):
    warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(2))))
    backfill(warehouse, feed(), tickers("A"), march(1), RUN)
    assert closes(warehouse) == Counter([("A", march(2), 10.0)])
    assert Archive(warehouse, STOCK_PRICES).read().isEmpty()


def test_bars_before_fetch_window_are_quarantined(warehouse):
    warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(2))))
    all_bars_df = feed(feed_bar("A", march(2)), feed_bar("A", march(3))).offered()
    unfiltered_feed = SimpleNamespace(
        ask=lambda requests: PriceAnswers.without_failures(
            all_bars_df.join(requests, "ticker"), requests
        )
    )
    load_prices(warehouse, unfiltered_feed, tickers("A"), RUN)
    assert closes(warehouse) == Counter([("A", march(2), 10.0), ("A", march(3), 10.0)])
    assert bag(warehouse.table(REJECTED_BARS).read(), "reason") == {
        ("outside_window",): 1
    }


def test_backfill_removes_later_months_missing_from_provider(warehouse):
    existing_df = bars(
        *(bar("A", march(day)) for day in (-20, -5, 2)), bar("B", march(-5))
    )
    warehouse.replace(RAW_STOCK_PRICES, existing_df)
    for _ in range(2):
        backfill(
            warehouse,
            feed(feed_bar("A", march(-6), 5.0)),
            tickers("A", "B"),
            march(-10),
            RUN,
        )
        assert closes(warehouse) == Counter(
            [("A", march(-20), 10.0), ("A", march(-6), 5.0), ("B", march(-5), 10.0)]
        )


@pytest.mark.parametrize("load", [load_prices, catch_up])
@pytest.mark.parametrize("retry", [RUN, Run(march(11))], ids=["same_day", "next_day"])
def test_interrupted_load_recovers_without_gaps_or_duplicates(warehouse, load, retry):
    warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(-3)), bar("B", march(-3))))
    days = [march(day) for day in (-3, -2, 2, 9)]
    price_feed = feed(*(feed_bar(ticker, day) for ticker in "AB" for day in days))
    last_bar_filter = "ticker = 'A' AND day(trade_date) = 9"
    with crash_during_append(RAW_STOCK_PRICES, last_bar_filter), pytest.raises(Crash):
        load(warehouse, price_feed, tickers("A", "B"), RUN)
    assert closes(warehouse).total() == 3
    if retry is RUN:
        # The crash can also happen before the new month's partition is registered in the catalog.
        table_name = warehouse.table(RAW_STOCK_PRICES).name
        warehouse.spark.sql(
            f"ALTER TABLE {table_name} DROP PARTITION (trade_month = 202603)"
        )

    load(warehouse, price_feed, tickers("A", "B"), retry)
    assert closes(warehouse) == Counter(
        (ticker, day, 10.0) for ticker in "AB" for day in days
    )


def test_interrupted_catch_up_is_completed_by_next_load(warehouse):
    warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(5))))
    history = [("A", 5), ("A", 9), ("NEW", -40), ("NEW", 2), ("NEW", 9)]
    price_feed = feed(*(feed_bar(ticker, march(day)) for ticker, day in history))
    load_args = (warehouse, price_feed, tickers("A", "NEW"))
    with crash_during_append(RAW_STOCK_PRICES, "day(trade_date) = 2"), pytest.raises(
        Crash
    ):
        catch_up(*load_args, RUN)
    load_prices(*load_args, RUN)
    catch_up(*load_args, RUN)
    assert closes(warehouse) == Counter(
        (ticker, march(day), 10.0) for ticker, day in history
    )


def test_catch_up_handles_very_old_watermark(warehouse):
    warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", date(999, 1, 1))))
    assert (
        catch_up(
            warehouse, feed(feed_bar("A", march(9))), tickers("A"), RUN
        ).rows_loaded
        == 1
    )


def test_interrupted_backfill_is_completed_without_refetching(warehouse):
    price_feed = feed(feed_bar("A", march(-40)), feed_bar("A", march(9)))
    with crash_during_append(RAW_STOCK_PRICES, "day(trade_date) = 9"), pytest.raises(
        Crash
    ):
        backfill(warehouse, price_feed, tickers("A"), march(-50), RUN)
    load_prices(warehouse, feed(), tickers("A"), Run(march(11)))
    stored_df = warehouse.table(RAW_STOCK_PRICES).read()
    assert bag(stored_df, "trade_date", "_loaded_at") == {
        (march(day), RUN_AT): 1 for day in (-40, 9)
    }


def test_failed_request_is_reported_and_refetched_once(warehouse):
    warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(2)), bar("B", march(2))))
    ok_response = (200, '[{"date": "2026-03-03", "close": 10, "volume": 1}]')
    responses = {"A": ok_response, "B": (503, "")}
    failing_feed = LivePriceFeed(
        lambda request, _: responses[request["ticker"]], NO_WAIT_POLICY
    )
    assert (
        load_prices(
            warehouse, failing_feed, tickers("A", "B"), Run(march(4))
        ).tickers_failed
        == 1
    )
    assert reported(warehouse) == {
        ("A", "loaded", None, 1): 1,
        ("B", "failed", "http_503", 0): 1,
    }

    history = [(ticker, march(day), 10.0) for ticker in "AB" for day in (2, 3, 4)]
    load_args = (
        warehouse,
        feed(*(feed_bar(*row) for row in history)),
        tickers("A", "B"),
        Run(march(5)),
    )
    load_prices(*load_args)
    assert [catch_up(*load_args).rows_loaded for _ in range(2)] == [2, 0]
    assert closes(warehouse) == Counter(history)


def test_malformed_json_is_retried_and_does_not_overwrite_profile(warehouse):
    warehouse.replace(
        RAW_COMPANY_PROFILES, rows.profiles(rows.profile("A"), rows.profile("B"))
    )
    # Intentionally malformed.
    malformed_json = '{},"error":"x"'
    provider = rows.provider(
        ("A", 200, malformed_json),
        ("A", 200, {"name": "New"}),
        ("B", 200, malformed_json),
    )
    load_profiles(warehouse, provider, tickers("A", "B"), RUN)
    stored_df = warehouse.table(RAW_COMPANY_PROFILES).read()
    assert bag(stored_df, "ticker", "company_name") == {
        ("A", "New"): 1,
        ("B", "B Ltd"): 1,
    }


def test_profile_load_upserts_valid_profiles_and_preserves_other_rows(warehouse):
    unchanged_rows = [
        rows.profile(ticker) for ticker in ("EMPTY", "DOWN", "LONG", None)
    ]
    duplicate_rows = [rows.profile("A", _source="manual")] * 2
    warehouse.replace(
        RAW_COMPANY_PROFILES, rows.profiles(*unchanged_rows, *duplicate_rows)
    )
    provider = rows.provider(
        ("A", 200, {"name": "Renamed"}),
        ("NEW", 200, {"name": "New", "finnhubIndustry": "Shops"}),
        ("EMPTY", 200, {}),
        ("DOWN", 503, ""),
        ("LONG", 200, {"name": "x" * 201}),
    )
    watchlist_df = tickers("A", "NEW", "EMPTY", "DOWN", "LONG")
    result = load_profiles(warehouse, provider, watchlist_df, RUN)
    assert (result.tickers_loaded, result.tickers_skipped, result.tickers_failed) == (
        2,
        2,
        1,
    )
    assert reported(warehouse) == Counter(
        [
            ("A", "loaded", None, 1),
            ("NEW", "loaded", None, 1),
            ("EMPTY", "empty", None, 0),
            ("DOWN", "failed", "http_503", 0),
            ("LONG", "rejected", "company_name_too_long", 0),
        ]
    )

    load_profiles(warehouse, provider, watchlist_df, RUN)
    stored_df = warehouse.table(RAW_COMPANY_PROFILES).read()
    assert bag(
        stored_df, "ticker", "sector", "_extracted_at", "_loaded_at", "_source"
    ) == Counter(
        [
            *[("A", None, EARLIER_RUN_AT, RUN_AT, "manual")] * 2,
            ("NEW", "Shops", RUN_AT, RUN_AT, "finnhub"),
            *(
                (row["ticker"], "Software", EARLIER_RUN_AT, EARLIER_RUN_AT, "finnhub")
                for row in unchanged_rows
            ),
        ]
    )
    assert bag(Archive(warehouse, COMPANY_PROFILES).read(), "ticker") == {
        ("A",): 1,
        ("NEW",): 1,
    }


def test_statement_load_keeps_latest_five_and_handles_error_objects(warehouse):
    existing_df = rows.statements(rows.statement("A", 2010), rows.statement("B", 2010))
    warehouse.replace(RAW_FINANCIAL_STATEMENTS, existing_df)
    statements = [
        {"date": f"{year}-12-31", "calendarYear": year} for year in range(2018, 2025)
    ]
    provider = rows.provider(
        ("A", 200, [{}, *statements]), ("B", 200, {"error": "limit reached"})
    )
    for _ in range(2):
        load_statements(warehouse, provider, tickers("A", "B"), RUN)

    expected_latest = Counter(("A", str(year)) for year in range(2020, 2025))
    stored_df = warehouse.table(RAW_FINANCIAL_STATEMENTS).read()
    assert bag(stored_df, "ticker", "fiscal_year") == expected_latest + Counter(
        [("B", "2010")]
    )
    assert (
        bag(Archive(warehouse, FINANCIAL_STATEMENTS).read(), "ticker", "fiscal_year")
        == expected_latest
    )
