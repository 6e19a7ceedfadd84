"""Price and volume time series analytics per ticker."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    lag,
    lead,
    lit,
    pandas_udf,
    sort_array,
    trunc,
    when,
)

from quotemill.functions.market import change_pct
from quotemill.functions.numbers import is_finite_positive
from quotemill.operators.timeseries import (
    collect_ticker_series,
    build_trading_calendar,
    with_moving_averages,
    ticker_date_window,
)
from quotemill.warehouse.layout import BAR_KEY

MOVING_AVERAGE_DAYS = (20, 50, 200)
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9


def compute_price_trends(closes: DataFrame) -> DataFrame:
    """Add moving averages and the percentage change from the previous and first close."""
    window = ticker_date_window()
    with_reference_closes = closes.withColumns(
        {
            "previous_close": lag("close_price").over(window),
            "first_close": first("close_price").over(window),
        }
    )
    changes = with_reference_closes.selectExpr(
        *closes.columns,
        f"{change_pct('close_price', 'previous_close')} AS change_pct",
        f"{change_pct('close_price', 'first_close')} AS total_change_pct",
    )
    return with_moving_averages(changes, "close_price", MOVING_AVERAGE_DAYS, "sma")


def compute_macd(closes: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    Uses a pandas UDF because EMAs are recursive, which window functions cannot express.
    """

    @pandas_udf("fast array<double>, slow array<double>, signal array<double>")
    def compute_macd_emas(series: pd.Series) -> pd.DataFrame:
        def compute_ema(values: np.ndarray, span: int) -> np.ndarray:
            return pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()

        rows = []
        for values in series:
            fast = compute_ema(values, FAST_SPAN)
            slow = compute_ema(values, SLOW_SPAN)
            rows.append((fast, slow, compute_ema(fast - slow, SIGNAL_SPAN)))
        return pd.DataFrame(rows, columns=["fast", "slow", "signal"], dtype=object)

    return (
        collect_ticker_series(closes, "close_price")
        .select("ticker", "dates", compute_macd_emas("values").alias("ema"))
        .selectExpr(
            "ticker", "inline(arrays_zip(dates, ema.fast, ema.slow, ema.signal))"
        )
        .selectExpr(
            "ticker",
            "dates AS trade_date",
            f"fast AS ema_{FAST_SPAN}",
            f"slow AS ema_{SLOW_SPAN}",
            "fast - slow AS macd",
            "signal AS macd_signal",
        )
    )


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars by calendar month, ignoring non-finite and non-positive prices."""
    window = ticker_date_window("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    aggregations = (
        "count(*) AS n_days",
        f"min_by(open_price, trade_date) FILTER (WHERE {is_finite_positive('open_price')})"
        " AS open_price",
        f"max(high_price) FILTER (WHERE {is_finite_positive('high_price')}) AS high_price",
        f"min(low_price) FILTER (WHERE {is_finite_positive('low_price')}) AS low_price",
        "max_by(close_price, trade_date) AS close_price",
        "sum(double(greatest(volume, 0))) AS volume",
    )
    return (
        bars.repartition("ticker")
        .groupBy("ticker", trunc("trade_date", "month").alias("month_start"))
        .agg(*map(expr, aggregations))
        .withColumn(
            "previous_close", when(is_consecutive, lag("close_price").over(window))
        )
        .withColumn("return_pct", expr(change_pct("close_price", "previous_close")))
        .drop("previous_close")
    )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill closes over each ticker's missing trading days, adding source date and age."""
    calendar = build_trading_calendar(closes)
    gap = lead("day_no").over(ticker_date_window()) - col("day_no") - 1
    return (
        closes.join(calendar, "trade_date")
        .withColumn("gap", coalesce(gap, lit(0)))
        .selectExpr("*", "explode(sequence(0, gap)) AS stale_days")
        .withColumnRenamed("trade_date", "price_date")
        .withColumn("day_no", col("day_no") + col("stale_days"))
        .join(calendar, "day_no")
        .select(*BAR_KEY, "close_price", "price_date", "stale_days")
    )


def detect_volume_spikes(
    volumes: DataFrame, days: int = 20, factor: float = 5
) -> DataFrame:
    """Find days where volume exceeds `factor` times the ticker's median over the prior `days`."""
    prior_volumes = collect_list("volume").over(
        ticker_date_window().rowsBetween(-days, -1)
    )
    median = f"(double(get(earlier, {(days - 1) // 2})) + double(get(earlier, {days // 2}))) / 2"
    return (
        volumes.withColumn("earlier", prior_volumes)
        # Pre-filter against the minimum volume so that most rows skip the sort.
        .where(
            f"size(earlier) = {days} AND volume > {factor} * double(array_min(earlier))"
        )
        .withColumn("earlier", sort_array("earlier"))
        .selectExpr(*BAR_KEY, "volume", f"{median} AS usual_volume")
        .where(col("volume") > factor * col("usual_volume"))
        .withColumn("volume_ratio", col("volume") / col("usual_volume"))
    )
