"""Approximate aggregations using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
    year,
)

from quotemill.functions.market import HAS_KEY
from quotemill.warehouse.layout import TableSpec, year_of

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# A sketch retains the 2^14 smallest hashes: exact below that cardinality, about 1% error above.
DISTINCT_SKETCH_BITS = 14

# Tracking this many tickers keeps the count error within 0.1% of a month's rows.
MAX_TRACKED_TICKERS = 2_048

DAILY_ACTIVITY = TableSpec(
    "marts",
    "daily_activity",
    {"trade_date": "date", "n_rows": "bigint", "tickers": "binary"},
    partition_by={"trade_year": year_of("trade_date")},
)


def estimate_return_quantiles(sector_returns: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns by sector and year."""
    estimates = percentile_approx(
        "return_pct", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sector_returns.groupBy("sector", year("trade_date").alias("trade_year"))
        .agg(count("*").alias("n_returns"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def daily_activity(raw_prices: DataFrame) -> DataFrame:
    """Aggregate positive-volume rows into a row count and a ticker theta sketch per trade date.

    Unlike HyperLogLog, theta sketch estimates do not depend on row order or duplicates.
    """
    # Hash tickers first because sketches ignore empty strings.
    sketch = theta_sketch_agg(xxhash64("ticker"), DISTINCT_SKETCH_BITS)
    return (
        raw_prices.filter(f"{HAS_KEY} AND volume > 0")
        .groupBy("trade_date")
        .agg(count("*").alias("n_rows"), sketch.alias("tickers"))
    )


def estimate_active_tickers(activity: DataFrame) -> DataFrame:
    """Roll up daily row counts and approximate distinct tickers by month, quarter and year."""
    merged_sketch = theta_union_agg("tickers", DISTINCT_SKETCH_BITS)
    return (
        activity.selectExpr("*", "explode(array('month', 'quarter', 'year')) AS grain")
        .groupBy("grain", expr("trunc(trade_date, grain) AS period_start"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_estimate(merged_sketch).alias("approx_tickers"),
        )
    )


def find_heavy_hitters(raw_prices: DataFrame, min_fraction: float = 0.015) -> DataFrame:
    """Find tickers estimated to account for at least `min_fraction` of a month's raw rows.

    Each task shuffles one frequent-items sketch per month instead of a count per ticker.
    """
    top_k_sql = f"approx_top_k(ticker, {int(1 / min_fraction) + 1}, {MAX_TRACKED_TICKERS}) AS top"
    return (
        raw_prices.filter(HAS_KEY)
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(count("*").alias("month_rows"), expr(top_k_sql))
        .selectExpr("month_start", "month_rows", "inline(top) AS (ticker, approx_rows)")
        .filter(col("approx_rows") >= min_fraction * col("month_rows"))
        .select("month_start", "ticker", "month_rows", "approx_rows")
    )
