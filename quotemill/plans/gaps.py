"""Backfills gaps in watchlist tickers' price histories into the raw and fact tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from quotemill.functions.market import HAS_USABLE_CLOSE
from quotemill.functions.text import date_literal
from quotemill.models.current import IS_USABLE_BAR
from quotemill.models.marts import fact_from_raw
from quotemill.operators.merges import replace_groups
from quotemill.operators.timeseries import build_trading_calendar
from quotemill.plans import prices
from quotemill.plans.load_report import write_load_report
from quotemill.quality.audits import find_gaps
from quotemill.run import Run
from quotemill.session import checkpoint, run_concurrently
from quotemill.sources.archive import Archive
from quotemill.sources.documents import GAP_FILLS
from quotemill.sources.providers import PRICE_REQUEST_KEY, PriceProvider
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    BAR_KEY,
    FCT_STOCK_PRICES,
    RAW_COMPANY_PROFILES,
    RAW_STOCK_PRICES,
)
from quotemill.warehouse.run_log import RunLog

FILL_STEP = "fill_gaps"

_replace_dates = partial(replace_groups, keys=BAR_KEY)


def fill_gaps(
    warehouse: Warehouse, provider: PriceProvider, tickers: DataFrame, run: Run
) -> DataFrame:
    """Send one request per gap and upsert the bars that have a usable close by ticker and date.

    Returns each request with its `outcome`: 'empty' if no bars were returned, 'filled' if no
    trading day is still missing, otherwise 'incomplete'. Failed requests count as empty here and
    as failed in the load report; their gaps remain, so the next run retries them.
    """
    prices.finish_interrupted_load(warehouse)
    raw_table = warehouse.table(RAW_STOCK_PRICES)
    fact_table = warehouse.table(FCT_STOCK_PRICES)
    run_log = RunLog(warehouse)
    if interrupted := run_log.unfinished(FILL_STEP):
        raw_table.discover_partitions()
        fact_table.discover_partitions()
        _load_archived(
            warehouse, Run(interrupted.run_at.date(), interrupted.run_at.time())
        )

    requests = checkpoint(
        find_gaps(raw_table.read())
        .join(tickers, "ticker", "left_semi")
        .selectExpr(
            "*", "gap_start AS window_start", "date_add(gap_end, 1) AS window_end"
        )
    )
    batch = _fetch_gap_bars(
        provider, requests.select(*PRICE_REQUEST_KEY), raw_table.read()
    )
    accepted_bars = batch.filter(prices.IS_ACCEPTED)
    fill_counts = checkpoint(_count_filled_days(accepted_bars, raw_table.read()))
    run_concurrently(
        warehouse.spark,
        lambda: Archive(warehouse, GAP_FILLS).write(accepted_bars, run, _replace_dates),
        lambda: prices.quarantine_rejected(warehouse, batch, run),
        lambda: write_load_report(
            warehouse, GAP_FILLS, prices.get_request_outcomes(batch), run
        ),
    )
    if not fill_counts.isEmpty():
        run_log.started(FILL_STEP, run)
        _load_archived(warehouse, run)

    outcome_sql = """CASE WHEN rows_loaded + rows_rejected = 0 THEN 'empty'
        WHEN days_filled = missing_days THEN 'filled' ELSE 'incomplete' END"""
    return (
        requests.join(prices.get_request_outcomes(batch), PRICE_REQUEST_KEY)
        .join(fill_counts, PRICE_REQUEST_KEY, "left")
        .join(
            _count_rows_per_request(fact_table.read(), requests),
            PRICE_REQUEST_KEY,
            "left",
        )
        .fillna(0)
        .selectExpr(
            "ticker",
            "gap_start",
            "gap_end",
            f"{outcome_sql} AS outcome",
            "rows_loaded",
            "rows_rejected",
            "rows_replaced",
            "missing_days - days_filled AS days_left",
            "count AS fact_rows",
        )
    )


def _fetch_gap_bars(
    provider: PriceProvider, requests: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Fetch a batch of trading-day bars, rejecting those without a usable close to fill a gap."""
    responses = provider.ask(requests)
    calendar = build_trading_calendar(raw_prices.filter(IS_USABLE_BAR))
    bars = responses.bars.join(calendar, expr("date(`date`) = trade_date"), "left_semi")
    reason_sql = (
        f"if(is_bar AND {HAS_USABLE_CLOSE} IS NOT TRUE, 'unusable_close', NULL)"
    )
    batch = prices.to_price_batch(responses._replace(bars=bars))
    return checkpoint(
        batch.withColumn("reason", expr(f"coalesce(reason, {reason_sql})"))
    )


def _count_filled_days(accepted_bars: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Count `days_filled` and `rows_replaced` per request. All replaced rows are unusable bars."""
    unusable_counts = (
        raw_prices.filter(f"({IS_USABLE_BAR}) IS NOT TRUE").groupBy(*BAR_KEY).count()
    )
    filled_days = accepted_bars.select(*PRICE_REQUEST_KEY, "trade_date").distinct()
    filled_days = filled_days.join(unusable_counts, list(BAR_KEY), "left")
    return filled_days.groupBy(*PRICE_REQUEST_KEY).agg(
        count("*").alias("days_filled"), F.sum("count").alias("rows_replaced")
    )


def _count_rows_per_request(df: DataFrame, requests: DataFrame) -> DataFrame:
    daily_counts = df.groupBy(*BAR_KEY).count().join(requests, "ticker")
    daily_counts = daily_counts.filter("trade_date BETWEEN gap_start AND gap_end")
    return daily_counts.groupBy(*PRICE_REQUEST_KEY).agg(F.sum("count").alias("count"))


def _load_archived(warehouse: Warehouse, run: Run) -> None:
    """Upsert the run's archived bars into the raw and fact tables. This is idempotent."""
    raw_table = warehouse.table(RAW_STOCK_PRICES)
    bars = raw_table.with_defaults(
        run.stamp(Archive(warehouse, GAP_FILLS).read(run.run_date))
    )
    fact_rows = fact_from_raw(bars, warehouse.table(RAW_COMPANY_PROFILES).read())
    raw_table.merge(bars, _replace_dates, BAR_KEY)
    # Leave later dates to the next build: advancing the watermark would skip other tickers' bars.
    fact_table = warehouse.table(FCT_STOCK_PRICES)
    within_watermark = col("trade_date") <= date_literal(
        fact_table.latest("trade_date")
    )
    fact_table.merge(fact_rows.filter(within_watermark), _replace_dates, BAR_KEY)
    RunLog(warehouse).completed(FILL_STEP, run)
