"""Daily job: load profiles, prices and optionally statements, then build the models."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, lit

from quotemill.plans.build import BuildOptions, BuildResult, build
from quotemill.plans.companies import CompanyLoad, load_profiles, load_statements
from quotemill.plans.prices import PriceLoad, load_prices
from quotemill.plans.windows import build_shared_windows, get_resume_date
from quotemill.run import Run
from quotemill.session import checkpoint, run_concurrently
from quotemill.sources.documents import (
    COMPANY_PROFILES,
    FINANCIAL_STATEMENTS,
    STOCK_PRICES,
)
from quotemill.sources.live import LivePriceFeed
from quotemill.sources.payloads import PROFILE_PAYLOAD, STATEMENT_PAYLOAD
from quotemill.sources.providers import JsonProvider, PriceProvider, fetch
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.run_log import RunLog

DAILY_STEP = "daily"


@dataclass(frozen=True)
class Providers:
    """Data providers for the job. `statements` is optional because no model depends on it."""

    prices: PriceProvider
    profiles: JsonProvider
    statements: JsonProvider | None = None


@dataclass(frozen=True)
class DailyResult:
    """Results of each step of the daily job."""

    profiles: CompanyLoad
    prices: PriceLoad
    statements: CompanyLoad | None
    build: BuildResult


def run_daily(
    warehouse: Warehouse,
    providers: Providers,
    tickers: DataFrame,
    run: Run,
    options: BuildOptions = BuildOptions(),
) -> DailyResult:
    """Run all steps in order, stopping at the first error.

    Every step is idempotent, so rerun the job to recover from any failure.
    With `options.gate` enabled, a data test failure causes the run to be logged as failed.
    """
    tickers = checkpoint(tickers)
    profiles = load_profiles(warehouse, providers.profiles, tickers, run)
    prices = load_prices(warehouse, providers.prices, tickers, run)
    statements = providers.statements and load_statements(
        warehouse, providers.statements, tickers, run
    )
    build_result = build(warehouse, tickers, run, options)
    rows_loaded = sum(
        load.rows_loaded for load in (profiles, prices, statements) if load
    )
    if options.gate and not build_result.passed:
        RunLog(warehouse).failed(DAILY_STEP, run)
    else:
        RunLog(warehouse).completed(DAILY_STEP, run, rows_loaded)
    return DailyResult(profiles, prices, statements, build_result)


def dry_run_fetch(
    price_feed: LivePriceFeed,
    profile_provider: JsonProvider,
    statement_provider: JsonProvider,
    tickers: DataFrame,
    run: Run,
) -> DataFrame:
    """Send every request of an initial load and report each outcome without storing any data.

    Use this to check API keys, limits and coverage before going live. The providers have separate
    rate limits, so they are queried concurrently.
    """
    requests = run.dated(tickers)
    windows = build_shared_windows(tickers, get_resume_date(None, run), run)
    responses = run_concurrently(
        tickers.sparkSession,
        lambda: price_feed.answers(windows),
        lambda: fetch(profile_provider, requests, PROFILE_PAYLOAD),
        lambda: fetch(statement_provider, requests, STATEMENT_PAYLOAD),
    )
    datasets = (STOCK_PRICES, COMPANY_PROFILES, FINANCIAL_STATEMENTS)
    outcomes = (
        response_df.select(
            lit(dataset.name).alias("dataset"),
            "ticker",
            "outcome",
            "attempts",
            "last_status",
            coalesce(array_size("records"), lit(0)).alias("n_records"),
        )
        for dataset, response_df in zip(datasets, responses)
    )
    return reduce(DataFrame.unionByName, outcomes)
