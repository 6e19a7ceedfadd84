"""Date windows to request from the price provider. Each window ends at the run date, exclusive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, greatest, lit

from quotemill.functions.text import date_literal
from quotemill.run import Run

FIRST_LOAD_DAYS = 730


def latest_trade_date(prices: DataFrame) -> date | None:
    """Return the maximum trade date. For a warehouse table, `Table.latest` scans less data."""
    return prices.agg(F.max("trade_date")).first()[0]


def get_resume_date(watermark: date | None, run: Run) -> Column:
    """Return the day after the latest stored date, or two years before the run on a first load."""
    return (
        date_literal(watermark, 1)
        if watermark
        else date_literal(run.run_date, -FIRST_LOAD_DAYS)
    )


def build_shared_windows(
    tickers: DataFrame, start: date | Column, run: Run
) -> DataFrame:
    """Build one request window per ticker, all with the same start date."""
    return tickers.withColumns(
        {"window_start": lit(start), "window_end": lit(run.run_date)}
    )


def build_per_ticker_windows(
    tickers: DataFrame, prices: DataFrame, run: Run
) -> DataFrame:
    """Build one request window per ticker, starting after that ticker's `last_trade_date`."""
    watermarks = prices.groupBy("ticker").agg(
        F.max("trade_date").alias("last_trade_date")
    )
    start = coalesce(date_add("last_trade_date", 1), get_resume_date(None, run))
    return tickers.join(watermarks, "ticker", "left").withColumns(
        {"window_start": start, "window_end": lit(run.run_date)}
    )


def compare_windows(tickers: DataFrame, prices: DataFrame, run: Run) -> DataFrame:
    """Compare per-ticker and shared windows, counting the days the shared window would miss."""
    shared_start = get_resume_date(latest_trade_date(prices), run)
    return build_per_ticker_windows(tickers, prices, run).select(
        *tickers.columns,
        "last_trade_date",
        col("window_start").alias("own_start"),
        shared_start.alias("shared_start"),
        "window_end",
        greatest(datediff(shared_start, "window_start"), lit(0)).alias(
            "days_uncovered"
        ),
    )
