"""Price ingestion: compute windows, fetch, normalise, archive and overwrite the date range.

Windows are derived from the stored data, so a partial write would leave permanent gaps. Each load
therefore stages its full batch and logs its start before making any other write. Every price job
first replays any interrupted batch, regardless of which job or run date produced it.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from quotemill import schemas
from quotemill.operators.merges import (
    conform_to_schema,
    replace_groups,
    replace_range,
    rows_in_range,
)
from quotemill.plans.load_report import write_load_report, get_pending_retry_windows
from quotemill.plans.windows import (
    build_per_ticker_windows,
    build_shared_windows,
    get_resume_date,
)
from quotemill.run import Run
from quotemill.session import checkpoint, run_concurrently
from quotemill.sources.archive import Archive
from quotemill.sources.documents import STOCK_PRICES
from quotemill.sources.payloads import normalize_bars
from quotemill.sources.providers import PRICE_REQUEST_KEY, PriceAnswers, PriceProvider
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    RUN_DATE_PARTITION,
    RAW_STOCK_PRICES,
    TableSpec,
    filter_traded_since,
)
from quotemill.warehouse.run_log import RunLog

logger = logging.getLogger(__name__)

WRITE_STEP = "write_prices"

REJECTED_BARS = TableSpec(
    "quarantine",
    "rejected_bars",
    {
        "ticker": "string",
        **schemas.BAR_VALUE_COLUMNS,
        "reason": "string",
        "run_date": "date",
    },
    partition_by=RUN_DATE_PARTITION,
)

# A batch has one row per bar and one per request. `reason` holds the bar's rejection reason or
# the request's failure reason.
LAST_BATCH = TableSpec(
    "staging",
    "last_price_batch",
    {
        "ticker": "string",
        "window_start": "date",
        "window_end": "date",
        **schemas.BAR_VALUE_COLUMNS,
        "reason": "string",
        "is_bar": "boolean",
    },
)
IS_ACCEPTED = "is_bar AND reason IS NULL"
IS_REJECTED = "is_bar AND reason IS NOT NULL"

_IS_NONEMPTY_WINDOW = "window_start < window_end"
_RANGE_KWARGS = {"key": "ticker", "date": "trade_date", "start": "window_start"}
_replace_range = partial(replace_range, **_RANGE_KWARGS)


@dataclass(frozen=True)
class PriceLoad:
    """Result of a price load. `resumed_after` is the latest stored date before a daily load."""

    added: DataFrame
    per_ticker: DataFrame
    tickers_loaded: int
    tickers_empty: int
    tickers_failed: int
    rows_loaded: int
    rows_rejected: int
    resumed_after: date | None = None


def load_prices(
    warehouse: Warehouse, provider: PriceProvider, tickers: DataFrame, run: Run
) -> PriceLoad:
    """Incrementally load bars after the latest trade date stored across all tickers."""
    finish_interrupted_load(warehouse)
    watermark = warehouse.table(RAW_STOCK_PRICES).latest("trade_date")
    requests = build_shared_windows(
        tickers, get_resume_date(watermark, run), run
    ).filter(_IS_NONEMPTY_WINDOW)
    result = store_price_responses(warehouse, provider.ask(requests), run, all_new=True)
    return replace(result, resumed_after=watermark)


def catch_up(
    warehouse: Warehouse, provider: PriceProvider, tickers: DataFrame, run: Run
) -> PriceLoad:
    """Load each ticker from its own watermark, or from an earlier window whose request failed.

    This backfills new and stalled tickers and prevents outages from leaving gaps.
    """
    finish_interrupted_load(warehouse)
    requests = (
        build_per_ticker_windows(tickers, warehouse.table(RAW_STOCK_PRICES).read(), run)
        .join(get_pending_retry_windows(warehouse, STOCK_PRICES), "ticker", "left")
        .selectExpr(
            "ticker", "least(window_start, owed_start) AS window_start", "window_end"
        )
    )
    return store_price_responses(
        warehouse, provider.ask(checkpoint(requests.filter(_IS_NONEMPTY_WINDOW))), run
    )


def backfill(
    warehouse: Warehouse,
    provider: PriceProvider,
    tickers: DataFrame,
    start: date,
    run: Run,
) -> PriceLoad:
    """Reload prices from `start`. Tickers with no provider data keep their existing bars."""
    finish_interrupted_load(warehouse)
    requests = build_shared_windows(tickers, start, run).filter(_IS_NONEMPTY_WINDOW)
    return store_price_responses(warehouse, provider.ask(requests), run)


def finish_interrupted_load(warehouse: Warehouse) -> None:
    """Replay the staged batch, without refetching, if its write was never logged as complete."""
    if interrupted := RunLog(warehouse).unfinished(WRITE_STEP):
        logger.warning("finishing the price load of %s", interrupted.run_at)
        warehouse.table(RAW_STOCK_PRICES).discover_partitions()
        batch = warehouse.table(LAST_BATCH).read()
        _apply_batch(
            warehouse,
            batch,
            _compute_batch_totals(batch),
            Run(interrupted.run_at.date(), interrupted.run_at.time()),
        )


def store_price_responses(
    warehouse: Warehouse, responses: PriceAnswers, run: Run, all_new: bool = False
) -> PriceLoad:
    """Archive the bars, then overwrite their tickers' rows from `window_start` onwards.

    Invalid bars are quarantined. Every request is recorded in the load report; empty or failed
    requests leave existing bars unchanged. The caller must finish any interrupted load first. Set
    `all_new` when the windows start after every existing bar, to skip the scan for overlaps.
    """
    batch = checkpoint(to_price_batch(responses))
    stage_batch = partial(warehouse.table(LAST_BATCH).overwrite, batch)
    totals, _ = run_concurrently(
        warehouse.spark, lambda: _compute_batch_totals(batch), stage_batch
    )
    if totals.requests:
        _apply_batch(warehouse, batch, totals, run, all_new)

    counts = (
        totals.loaded,
        totals.empty,
        totals.failed,
        totals.rows_loaded,
        totals.rows_rejected,
    )
    level = logging.WARNING if totals.empty or totals.failed else logging.INFO
    logger.log(
        level, "%d tickers loaded, %d empty, %d failed; %d bars, %d rejected", *counts
    )
    added_bars = get_accepted_bars(warehouse, batch, run).select(
        *RAW_STOCK_PRICES.columns
    )
    return PriceLoad(added_bars, get_request_outcomes(batch), *counts)


def to_price_batch(responses: PriceAnswers) -> DataFrame:
    """Union the normalised bars and their requests, conformed to the `LAST_BATCH` schema."""
    # Reject bars dated before their window: a rerun would duplicate them instead of replacing them.
    reason_sql = (
        "CASE WHEN (trade_date >= window_start) IS NOT TRUE THEN 'outside_window' END"
    )
    bars = normalize_bars(responses.bars).withColumns(
        {"reason": expr(f"coalesce(reason, {reason_sql})"), "is_bar": lit(True)}
    )
    requests = responses.requests.selectExpr(
        *PRICE_REQUEST_KEY, "failure AS reason", "false AS is_bar"
    )
    return conform_to_schema(bars, LAST_BATCH.columns).union(
        conform_to_schema(requests, LAST_BATCH.columns)
    )


def get_accepted_bars(warehouse: Warehouse, batch: DataFrame, run: Run) -> DataFrame:
    """Return the batch's accepted bars with audit columns added."""
    return warehouse.table(RAW_STOCK_PRICES).with_defaults(
        run.stamp(batch.filter(IS_ACCEPTED))
    )


def get_request_outcomes(batch: DataFrame) -> DataFrame:
    """Return each request's status, reason and row counts for the load report."""
    status_sql = """CASE WHEN rows_loaded > 0 THEN 'loaded' WHEN rows_rejected > 0 THEN 'rejected'
        WHEN reason IS NULL THEN 'empty' ELSE 'failed' END"""
    return (
        batch.groupBy(*PRICE_REQUEST_KEY)
        .agg(
            F.min("reason").alias("reason"),
            expr(f"count_if({IS_ACCEPTED}) AS rows_loaded"),
            expr(f"count_if({IS_REJECTED}) AS rows_rejected"),
        )
        .withColumn("status", expr(status_sql))
    )


def quarantine_rejected(warehouse: Warehouse, batch: DataFrame, run: Run) -> None:
    """Upsert the batch's rejected bars into quarantine by run date, ticker and trade date."""
    upsert = partial(replace_groups, keys=["run_date", "ticker", "trade_date"])
    warehouse.table(REJECTED_BARS).merge(run.dated(batch.filter(IS_REJECTED)), upsert)


def _compute_batch_totals(batch: DataFrame) -> Row:
    return (
        get_request_outcomes(batch)
        .selectExpr(
            "count(*) AS requests",
            *(
                f"count_if(status = '{name}') AS {name}"
                for name in ("loaded", "empty", "failed")
            ),
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in ("rows_loaded", "rows_rejected")
            ),
            "min(window_start) FILTER (WHERE status = 'loaded') AS earliest",
        )
        .first()
    )


def _apply_batch(
    warehouse: Warehouse, batch: DataFrame, totals: Row, run: Run, all_new: bool = False
) -> None:
    """Run all writes for a staged batch. Each write is safe to retry."""
    table = warehouse.table(RAW_STOCK_PRICES)
    run_log = RunLog(warehouse)

    def write_bars() -> None:
        accepted_bars = get_accepted_bars(warehouse, batch, run)
        # Merge the archive by range too, or a second load that day would erase the first's backup.
        Archive(warehouse, STOCK_PRICES).write(accepted_bars, run, _replace_range)
        if all_new:
            table.append(accepted_bars)
        else:
            recent_bars = filter_traded_since(table.scan(), totals.earliest)
            table.supersede(
                rows_in_range(recent_bars, accepted_bars, **_RANGE_KWARGS),
                accepted_bars,
                _replace_range,
            )

    write_tasks = [
        lambda: write_load_report(
            warehouse, STOCK_PRICES, get_request_outcomes(batch), run
        )
    ]
    if totals.rows_loaded:
        write_tasks.append(write_bars)
    if totals.rows_rejected:
        write_tasks.append(lambda: quarantine_rejected(warehouse, batch, run))
    run_log.started(WRITE_STEP, run)
    run_concurrently(warehouse.spark, *write_tasks)
    run_log.completed(WRITE_STEP, run, totals.rows_loaded)
