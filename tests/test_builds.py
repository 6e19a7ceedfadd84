"""Tests for staging rules, incremental fact loads, data quality gates and the daily job."""

from collections import Counter
from functools import partial
from unittest.mock import Mock

import pytest

from quotemill.models.marts import fact_from_raw
from quotemill.models.staging import STG_STOCK_PRICES
from quotemill.plans.build import BUILD_RESULTS, BuildOptions, build
from quotemill.plans.daily import Providers, run_daily
from quotemill.plans.facts import update_fact
from quotemill.plans.screening import QUARANTINE_PRICES, QUARANTINE_PROFILES
from quotemill.warehouse.layout import (
    DIM_COMPANY,
    FCT_STOCK_PRICES,
    RAW_COMPANY_PROFILES,
    RAW_STOCK_PRICES,
)
from quotemill.warehouse.run_log import RunLog
from tests import rows
from tests.faults import Crash, crash_during_append
from tests.rows import RUN, bag, bar, bars, march, profile, profiles, tickers

BOTH_MARTS = {"dim_company", "fct_stock_prices"}


def test_staging_filters_and_computes_on_unrounded_prices():
    cases = {
        (10.004, 10.016): (10.0, 10.02, 0.12),
        (0.0, 5.0): (0.0, 5.0, None),
        (None, 5.0): (None, 5.0, None),
        (1.0, 0.004): (1.0, 0.0, -99.6),
        (1.005, 2.675): (1.01, 2.68, 166.1692),
    }
    price_pairs = [*cases, (1.0, 0.0), (1.0, -1.0), (1.0, None)]
    raw_df = bars(
        *(
            bar("A", march(1), close_price, open_price=open_price)
            for open_price, close_price in price_pairs
        )
    )
    staged_df = STG_STOCK_PRICES.apply(raw_df)
    assert bag(staged_df, "open_price", "close_price", "daily_return_pct") == Counter(
        cases.values()
    )


def update_and_collect_fact(warehouse, raw_df, cap=5000.0, **options) -> Counter:
    model = partial(fact_from_raw, raw_profiles=profiles(profile("A", cap=cap)))
    fact_df = update_fact(warehouse, raw_df, model, RUN, **options)
    return bag(
        fact_df.selectExpr(
            "ticker", "day(trade_date)", "close_price", "market_cap_tier"
        )
    )


def test_late_arriving_rows_require_lookback_or_full_refresh(warehouse):
    update_and_collect_fact(warehouse, bars(bar("A", march(1)), bar("A", march(2))))
    revised_df = bars(
        *(bar("A", march(day), 5.0) for day in (1, 2, 3)), bar("B", march(2))
    )
    old, new = (10.0, "Mid Cap"), (5.0, "Mega Cap")
    late_row = ("B", 2, 10.0, None)

    expected = [("A", 1, *old), ("A", 2, *old), ("A", 3, *new)]
    assert (
        update_and_collect_fact(warehouse, revised_df, 1e6)
        == update_and_collect_fact(warehouse, revised_df, 1e6)
        == Counter(expected)
    )
    expected = [("A", 1, *old), ("A", 2, *new), ("A", 3, *new), late_row]
    assert update_and_collect_fact(
        warehouse, revised_df, 1e6, lookback_days=2
    ) == Counter(expected)
    expected = [("A", 1, *new), ("A", 2, *new), ("A", 3, *new), late_row]
    assert update_and_collect_fact(
        warehouse, revised_df, 1e6, full_refresh=True
    ) == Counter(expected)


def test_fact_table_with_only_null_dates_is_rebuilt(warehouse):
    update_and_collect_fact(warehouse, bars(bar("A", None)))
    assert (
        update_and_collect_fact(
            warehouse, bars(bar("A", None), bar("A", march(1)))
        ).total()
        == 2
    )


def test_lookback_without_watermark_loads_all_bars_with_non_null_keys(warehouse):
    raw_df = bars(
        bar("A", None), bar(None, march(1)), bar("A", march(-900)), bar("A", march(1))
    )
    assert update_and_collect_fact(warehouse, raw_df, lookback_days=7).total() == 2


def test_fact_update_recovers_from_partial_write(warehouse):
    update_and_collect_fact(warehouse, bars(bar("A", march(1)), bar("B", march(1))))
    raw_df = bars(
        *(bar(ticker, march(day)) for ticker in ("A", "B") for day in (1, 2, 3))
    )
    with crash_during_append(FCT_STOCK_PRICES, "ticker = 'A'"), pytest.raises(Crash):
        update_and_collect_fact(warehouse, raw_df)
    assert sorted(update_and_collect_fact(warehouse, raw_df).values()) == [1] * 6


def built(warehouse, raw_prices, raw_profiles, **options):
    warehouse.replace(RAW_STOCK_PRICES, bars(*raw_prices))
    warehouse.replace(RAW_COMPANY_PROFILES, profiles(*raw_profiles))
    return build(warehouse, tickers("A", "B"), RUN, BuildOptions(**options))


@pytest.mark.parametrize(
    ("price", "company", "failed", "marts"),
    [
        ({}, {}, [], BOTH_MARTS),
        ({"volume": None}, {}, ["stg_stock_prices.volume.not_null"], {"dim_company"}),
        (
            {},
            {"company_name": None},
            ["stg_company_profiles.company_name.not_null"],
            set(),
        ),
        ({"volume": 0}, {}, ["fct_stock_prices.volume.positive"], BOTH_MARTS),
    ],
    ids=["clean", "bad_price", "bad_profile", "bad_fact"],
)
def test_failed_data_test_skips_only_downstream_nodes(
    warehouse, price, company, failed, marts
):
    result = built(warehouse, [bar("A", march(1), **price)], [profile("A", **company)])
    assert [node.node for node in result.failed_tests] == failed
    assert result.passed == (not failed)
    tables_df = warehouse.spark.sql(f"SHOW TABLES IN {warehouse.namespace('marts')}")
    assert {
        row.tableName for row in tables_df.collect() if not row.isTemporary
    } == marts
    build_results_df = warehouse.table(BUILD_RESULTS).read()
    assert (
        bag(build_results_df, "node", "status", "n") == Counter(result.nodes)
        and len(result.nodes) == 30
    )


def test_staging_views_reflect_raw_table_changes(spark, warehouse):
    built(
        warehouse, [bar("A", march(1), volume=None)], [profile("A", company_name=None)]
    )
    view = f"{warehouse.namespace('staging')}.stg_stock_prices"
    warehouse.table(RAW_STOCK_PRICES).append(bars(bar("A", march(2))))
    assert spark.catalog.getTable(view).tableType == "VIEW"
    assert spark.newSession().table(view).count() == 2


def test_quarantine_unblocks_marts_without_modifying_raw_rows(warehouse):
    invalid_bars = {
        "missing_ticker": bar(None, march(1)),
        "unwatched_ticker": bar("a", march(1)),
        "missing_trade_date": bar("A", None),
        "missing_volume": bar("A", march(2), volume=None),
        "undefined_return": bar("A", march(3), open_price=0.0),
    }
    raw_prices = [bar("A", march(1)), bar(None, None, -1.0), *invalid_bars.values()]
    raw_profiles = [
        profile("A"),
        profile("B"),
        profile("B"),
        profile("C", company_name=None),
    ]
    assert built(warehouse, raw_prices, raw_profiles, quarantine=True).passed

    def collect_reasons(spec) -> list[str]:
        return sorted(row.reason for row in warehouse.table(spec).read().collect())

    assert collect_reasons(QUARANTINE_PRICES) == sorted(invalid_bars)
    assert collect_reasons(QUARANTINE_PROFILES) == [
        "missing_company_name",
        *["repeated_ticker"] * 2,
    ]
    assert warehouse.table(FCT_STOCK_PRICES).read().count() == 1
    assert bag(warehouse.table(RAW_STOCK_PRICES).read()) == bag(bars(*raw_prices))


def test_daily_job_is_idempotent(warehouse):
    providers = Providers(
        rows.feed(rows.feed_bar("A", march(6)), rows.feed_bar("A", march(9))),
        rows.provider(("A", 200, {"name": "A Ltd", "finnhubIndustry": "Shops"})),
        rows.provider(("A", 200, [{"revenue": 1}])),
    )
    specs = (RAW_STOCK_PRICES, RAW_COMPANY_PROFILES, DIM_COMPANY, FCT_STOCK_PRICES)
    states = []
    for _ in range(2):
        assert run_daily(warehouse, providers, tickers("A"), RUN).build.passed
        states.append([bag(warehouse.table(spec).read()) for spec in specs])
    assert states[0] == states[1] and [table.total() for table in states[0]] == [
        2,
        1,
        1,
        2,
    ]
    assert bag(RunLog(warehouse).entries().filter("step = 'daily'"), "n_rows") == {
        (4,): 1,
        (2,): 1,
    }


def test_daily_job_is_logged_as_failed_when_quality_gate_fails(warehouse):
    warehouse.replace(RAW_COMPANY_PROFILES, profiles(profile("A", company_name=None)))
    run_daily(warehouse, Providers(rows.feed(), rows.provider()), tickers("A"), RUN)
    assert bag(RunLog(warehouse).entries().filter("step = 'daily'"), "event") == {
        ("failed",): 1
    }


def test_daily_job_recovers_from_load_and_build_crashes(warehouse):
    price_feed = rows.feed(
        *(rows.feed_bar(ticker, march(day)) for ticker in "AB" for day in (-2, 3, 9))
    )
    providers = Providers(price_feed, rows.provider(("A", 200, {"name": "A Ltd"})))
    job_args = (providers, tickers("A", "B"), RUN, BuildOptions(gate=False))
    baseline_env, crash_env = (
        warehouse.in_environment(name) for name in ("calm", "troubled")
    )
    for env in (baseline_env, crash_env):
        raw_df = env.replace(RAW_STOCK_PRICES, bars(bar("A", march(-3))))
        env.replace(FCT_STOCK_PRICES, fact_from_raw(raw_df, profiles()))
    for spec in (RAW_STOCK_PRICES, FCT_STOCK_PRICES):
        with crash_during_append(
            spec, "ticker = 'A' AND day(trade_date) = 9"
        ), pytest.raises(Crash):
            run_daily(crash_env, *job_args)

    run_daily(crash_env, *job_args)
    run_daily(baseline_env, *job_args)
    for spec in (RAW_STOCK_PRICES, RAW_COMPANY_PROFILES, DIM_COMPANY, FCT_STOCK_PRICES):
        assert bag(crash_env.table(spec).read()) == bag(baseline_env.table(spec).read())


def test_step_failure_aborts_remaining_steps(warehouse):
    providers = Providers(
        prices=Mock(), profiles=Mock(attempts=Mock(side_effect=Crash))
    )
    with pytest.raises(Crash):
        run_daily(warehouse, providers, tickers("A"), RUN)
    providers.prices.ask.assert_not_called()
    assert RunLog(warehouse).entries().isEmpty()
