"""Filling gaps, retiring tickers, pruning the archive, and recovering from failed builds."""

from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from quotemill import schemas
from quotemill.models.marts import fact_from_raw
from quotemill.plans import recovery
from quotemill.plans.daily import Providers
from quotemill.plans.gaps import fill_gaps
from quotemill.plans.load_report import LOAD_REPORT
from quotemill.plans.moves import companion_table_spec
from quotemill.plans.prices import REJECTED_BARS, load_prices
from quotemill.plans.pruning import COLD_LAYER, prune_objects
from quotemill.plans.retirement import RETIREMENT_TESTS, retire_unwatched
from quotemill.plans.screening import SET_ASIDE_LAYER
from quotemill.sources.archive import Archive, archive_table
from quotemill.sources.documents import GAP_FILLS, OBJECT_STORE, STOCK_PRICES
from quotemill.warehouse.layout import (
    FCT_STOCK_PRICES,
    RAW_COMPANY_PROFILES,
    RAW_STOCK_PRICES,
)
from quotemill.warehouse.run_log import RunLog
from tests import rows
from tests.costs import random_bars, measure_shuffle_bytes
from tests.faults import Crash, crash_after_merge, crash_during_append
from tests.rows import (
    RUN,
    bag,
    bar,
    bars,
    document,
    feed,
    make_df,
    march,
    feed_bar,
    tickers,
)

NO_WAIT_RETRIES = recovery.Retries(wait_seconds=0)


@pytest.fixture
def holes(warehouse):
    """Seed gaps (A: March 3-6, B: March 6; no trading on the 4th) and return a price provider."""
    days_by_ticker = {"A": (2, 9), "B": (2, 3, 5, 9), "UNWATCHED": (2, 6, 9)}
    existing = [
        bar(name, march(day)) for name, days in days_by_ticker.items() for day in days
    ]
    raw_df = warehouse.replace(
        RAW_STOCK_PRICES, bars(*existing, bar("A", march(3), 0.0))
    )
    warehouse.replace(FCT_STOCK_PRICES, fact_from_raw(raw_df, rows.profiles()))
    feed_bars = [feed_bar("A", march(day)) for day in (3, 3, 4, 5)] + [
        feed_bar("A", march(6), 0.0)
    ]
    return feed(*feed_bars, feed_bar("UNWATCHED", march(3)))


def assert_fact_is_current(warehouse) -> None:
    raw_df = warehouse.table(RAW_STOCK_PRICES).read()
    assert bag(warehouse.table(FCT_STOCK_PRICES).read()) == bag(
        fact_from_raw(raw_df, rows.profiles())
    )
    assert raw_df.filter("ticker = 'A'").count() == 5


def test_fill_gaps_is_idempotent_and_reports_every_request(warehouse, holes):
    assert bag(fill_gaps(warehouse, holes, tickers("A", "B"), RUN)) == Counter(
        [
            ("A", march(3), march(6), "incomplete", 3, 1, 1, 1, 3),
            ("B", march(6), march(6), "empty", 0, 0, 0, 1, 0),
        ]
    )
    report_df = warehouse.table(LOAD_REPORT).read()
    expected_windows = Counter([("loaded", march(3)), ("empty", march(6))])
    assert bag(report_df, "status", "window_start") == expected_windows
    assert bag(fill_gaps(warehouse, holes, tickers("A", "B"), RUN), "rows_loaded") == {
        (0,): 2
    }
    assert_fact_is_current(warehouse)
    assert [
        Archive(warehouse, kind).read().count() for kind in (GAP_FILLS, STOCK_PRICES)
    ] == [3, 0]
    assert bag(warehouse.table(REJECTED_BARS).read(), "reason") == {
        ("unusable_close",): 1
    }


def test_fill_gaps_rerun_updates_fact_after_crash(warehouse, holes):
    with crash_after_merge(RAW_STOCK_PRICES), pytest.raises(Crash):
        fill_gaps(warehouse, holes, tickers("A"), RUN)
    fill_gaps(warehouse, feed(), tickers("A"), RUN)
    assert_fact_is_current(warehouse)


def test_fill_gaps_does_not_shuffle_existing_bars(warehouse):
    history_df = random_bars(1000, 30).filter("ticker != 'T7' OR day(trade_date) != 9")
    raw_df = warehouse.replace(RAW_STOCK_PRICES, history_df)
    warehouse.replace(FCT_STOCK_PRICES, fact_from_raw(raw_df, rows.profiles()))
    provider = feed(feed_bar("T7", date(2025, 1, 9)))
    assert (
        measure_shuffle_bytes(
            lambda: fill_gaps(warehouse, provider, tickers("T7"), RUN)
        )
        < 45 * 30_000
    )
    for spec in (RAW_STOCK_PRICES, FCT_STOCK_PRICES):
        key_counts = bag(warehouse.table(spec).read(), "ticker", "trade_date")
        assert len(key_counts) == key_counts.total() == 30_000


def test_retirement_recovers_from_crash_and_removes_archived_rows(warehouse):
    specs = [RAW_STOCK_PRICES, archive_table(STOCK_PRICES), OBJECT_STORE]
    provider = feed(
        *(feed_bar(name, march(day)) for name in ("A", "GONE") for day in (-9, 2, 2))
    )
    load_prices(warehouse, provider, tickers("A", "GONE"), RUN)
    warehouse.table(RAW_STOCK_PRICES).append(bars(bar(None, None)))
    objects = [document(key, "") for key in ("x/GONE/y", "x//y", "x/GONE")]
    warehouse.replace(OBJECT_STORE, make_df(schemas.ARCHIVE_OBJECTS, objects))
    assert set(
        bag(retire_unwatched(warehouse, tickers(), RUN, specs), "rows_moved")
    ) == {(0,)}

    retired_spec = companion_table_spec(RAW_STOCK_PRICES, "retired")
    with crash_during_append(retired_spec, "month(trade_date) = 3"), pytest.raises(
        Crash
    ):
        retire_unwatched(warehouse, tickers("A"), RUN, specs)
    assert bag(retire_unwatched(warehouse, tickers("A"), RUN, specs)) == Counter(
        [
            *(
                (spec.name, *row)
                for spec in specs[:2]
                for row in [("A", 3, 0), ("GONE", 0, 3)]
            ),
            ("raw_stock_prices", None, 1, 0),
            *(
                ("archive_objects", *row)
                for row in [("GONE", 0, 1), ("", 0, 1), (None, 1, 0)]
            ),
        ]
    )
    assert bag(warehouse.table(RETIREMENT_TESTS).read(), "failures") == {(0,): 1}


def test_retirement_does_not_shuffle_retained_rows(warehouse):
    history_df = random_bars(1000, 30)
    watchlist = tickers(*(f"T{n}" for n in range(1, 1000)))
    warehouse.replace(RAW_STOCK_PRICES, history_df)
    specs = [RAW_STOCK_PRICES]
    assert (
        measure_shuffle_bytes(
            lambda: retire_unwatched(warehouse, watchlist, RUN, specs)
        )
        < 15 * 30_000
    )
    assert bag(warehouse.table(RAW_STOCK_PRICES).read()) == bag(
        history_df.filter("ticker != 'T0'")
    )


def test_pruning_retains_only_objects_needed_for_restore(warehouse):
    # Some bodies are empty or corrupted on purpose.
    cases = {
        "stock_prices/A/2026-03-03.json": (
            [{"trade_date": march(d)} for d in (1, 2)],
            "needed",
            1,
        ),
        "stock_prices/A/2026-03-04.json": ([{"trade_date": march(3)}], "spare", 0),
        "stock_prices/A/2026-03-05.json": ([{"trade_date": march(2)}] * 2, "needed", 2),
        "stock_prices/A/2026-03-06.json": ("", "unreadable", 0),
        "stock_prices/A/2026-02-30.json": ([], "stray", 0),
        "company_profiles/A/2026-03-03.json": ({"sector": "Shops"}, "needed", 1),
        "company_profiles/A/2026-03-04.json": ({}, "spare", 0),
        "company_profiles/A/2026-03-05.json": (
            '{"sector": "X"},"y":1',
            "unreadable",
            0,
        ),
        "other/A/2026-03-05.json": ([], "stray", 0),
    }
    df = make_df(
        schemas.ARCHIVE_OBJECTS, [document(k, case[0]) for k, case in cases.items()]
    )
    warehouse.replace(OBJECT_STORE, df)
    first_result = bag(
        prune_objects(warehouse), "object_key", "verdict", "rows_restored"
    )
    assert first_result == Counter((key, *case[1:]) for key, case in cases.items())

    second_result = bag(
        prune_objects(warehouse), "object_key", "verdict", "rows_restored"
    )
    assert second_result == Counter(row for row in first_result if row[1] == "needed")
    specs = (OBJECT_STORE, companion_table_spec(OBJECT_STORE, COLD_LAYER))
    store_dfs = [warehouse.table(spec).read() for spec in specs]
    assert bag(store_dfs[0]) + bag(store_dfs[1].drop("reason")) == bag(df)


def daily_events(warehouse) -> list[str]:
    events_df = (
        RunLog(warehouse).entries().filter("step = 'daily'").orderBy("logged_at")
    )
    return [row.event for row in events_df.collect()]


def test_run_completes_only_after_invalid_rows_are_quarantined(warehouse):
    invalid = [
        bar("A", march(1), volume=0),
        bar("B", march(1)),
        bar("UNWATCHED", march(1)),
    ]
    warehouse.replace(
        RAW_STOCK_PRICES, bars(bar("A", march(2)), bar("B", None, -1.0), *invalid)
    )
    profiles_df = rows.profiles(rows.profile("A"), rows.profile("B", sector=None))
    warehouse.replace(RAW_COMPANY_PROFILES, profiles_df)
    providers = Providers(feed(), rows.provider())
    watchlist = tickers("A", "B")

    assert not recovery.run_with_retries(
        warehouse, providers, watchlist, RUN, retries=NO_WAIT_RETRIES
    )
    assert daily_events(warehouse) == ["failed"]
    assert recovery.recover_build(warehouse, watchlist, RUN, NO_WAIT_RETRIES)
    assert daily_events(warehouse) == ["failed", "completed"]
    quarantined_df = warehouse.table(
        companion_table_spec(RAW_STOCK_PRICES, SET_ASIDE_LAYER)
    ).read()
    assert bag(quarantined_df, "ticker", "reason") == Counter(
        [
            ("A", "not_volume_positive"),
            ("B", "missing_profile"),
            ("UNWATCHED", "unwatched_ticker"),
        ]
    )
    tests_per_attempt = bag(
        warehouse.table(recovery.TASK_TESTS).read(), "run_no", "attempt"
    )
    assert tests_per_attempt == {(1, 1): 30, (1, 2): 30, (2, 1): 30}


def test_downstream_tasks_are_skipped_after_retries_are_exhausted(warehouse):
    providers = Providers(
        prices=Mock(), profiles=Mock(attempts=Mock(side_effect=Crash))
    )
    assert not recovery.run_with_retries(
        warehouse, providers, tickers("A"), RUN, retries=NO_WAIT_RETRIES
    )
    assert bag(
        warehouse.table(recovery.TASK_LOG).read(), "task", "status", "attempts"
    ) == Counter(
        [
            ("profiles", "failed", 2),
            *((t, "skipped", 0) for t in ("prices", "models", "complete")),
        ]
    )
