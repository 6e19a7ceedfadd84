"""Per-ticker risk metrics: volatility, value at risk, drawdown, beta and outlier bounds."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    pandas_udf,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from quotemill.functions.statistics import correlation, varies
from quotemill.operators.timeseries import collect_ticker_series, ticker_date_window
from quotemill.warehouse.layout import BAR_KEY

TRADING_DAYS_PER_YEAR = 252
VOLATILITY_DAYS = 21

# The 95% value at risk (VaR) is based on the fifth lowest of the last 100 returns.
VAR_DAYS, VAR_RANK = 100, 5


def compute_rolling_risk(returns: DataFrame) -> DataFrame:
    """Compute trailing annualised volatility and historical value at risk per ticker and date."""
    window = ticker_date_window()
    row_num = row_number().over(window)
    stddev = stddev_samp("return_pct").over(window.rowsBetween(1 - VOLATILITY_DAYS, 0))
    var_returns = collect_list("return_pct").over(window.rowsBetween(1 - VAR_DAYS, 0))
    volatility = stddev * math.sqrt(TRADING_DAYS_PER_YEAR)
    return returns.select(
        *BAR_KEY,
        "return_pct",
        when(row_num >= VOLATILITY_DAYS, volatility).alias("volatility_pct"),
        when(row_num >= VAR_DAYS, -sort_array(var_returns)[VAR_RANK - 1]).alias(
            "var_95_pct"
        ),
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    drawdowns = closes.withColumn(
        "peak", F.max(struct("close_price", "trade_date")).over(ticker_date_window())
    ).withColumn("drawdown", expr("1 - close_price / peak.close_price"))
    sort_key = struct((-col("drawdown")).alias("rank"), "trade_date", "peak")
    trough = F.min(when(col("drawdown") > 0, sort_key)).over(
        Window.partitionBy("ticker")
    )
    is_recovered = (
        "trade_date > worst.trade_date AND close_price >= worst.peak.close_price"
    )
    return (
        drawdowns.withColumn("worst", trough)
        .groupBy("ticker")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.max("worst.peak.trade_date").alias("peak_date"),
            F.max("worst.trade_date").alias("trough_date"),
            expr(f"min(trade_date) FILTER (WHERE {is_recovered}) AS recovery_date"),
        )
    )


def compute_market_beta(returns: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute each ticker's OLS beta, alpha and R-squared against the equal-weighted market."""
    # One row per date, so the broadcast size is bounded by the number of trading days.
    market_returns = returns.groupBy("trade_date").agg(
        avg("return_pct").alias("market_pct")
    )
    slope = "try_divide(covar_pop(return_pct, market_pct), var_pop(market_pct))"
    beta = f"if({varies('market_pct')}, {slope}, NULL)"
    return (
        returns.join(broadcast(market_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            expr(f"{beta} AS beta"),
            expr(f"avg(return_pct) - {beta} * avg(market_pct) AS alpha"),
            expr(f"pow({correlation('return_pct', 'market_pct')}, 2) AS r_squared"),
        )
        .where(col("n_days") >= min_days)
    )


def compute_sigma_clipped_bounds(
    returns: DataFrame, n_sigma: float = 3, min_days: int = 30
) -> DataFrame:
    """Compute per-ticker return bounds by sigma clipping until no outliers remain.

    The number of iterations varies by ticker, so each ticker's history is processed independently.
    """

    def sigma_clip(values: np.ndarray) -> tuple[int, float, float]:
        inliers = values
        while True:
            mean = inliers.mean()
            threshold = n_sigma * inliers.std(ddof=1)
            is_outlier = np.abs(inliers - mean) > threshold
            if not is_outlier.any():
                return len(values) - len(inliers), mean - threshold, mean + threshold
            inliers = inliers[~is_outlier]

    @pandas_udf("n_dropped bigint, lower_bound double, upper_bound double")
    def bounds_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, series), columns=["n_dropped", "lower_bound", "upper_bound"]
        )

    return (
        collect_ticker_series(returns, "return_pct", min_days)
        .withColumn("bounds", bounds_udf("values"))
        .selectExpr("ticker", "bigint(size(`values`)) AS n_returns", "bounds.*")
    )
