"""Window operations on daily time series.

All inputs have at most one row per ticker and date, or one row per date. Each window partition is
therefore limited to a few hundred rows per year, regardless of duplicates in the raw table.
"""

from collections.abc import Sequence
from functools import reduce
from math import gcd
from operator import add

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from quotemill.session import repartition_by_size


def ticker_date_window(date: str = "trade_date") -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy(date)


def global_date_window(date: str = "trade_date") -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only with one row per date."""
    return Window.orderBy(date)


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct trade dates, numbered from 1 as `day_no`.

    With one row per date, the result is small enough to broadcast.
    """
    dates = df.select("trade_date").filter("trade_date IS NOT NULL").distinct()
    return broadcast(
        dates.withColumn("day_no", row_number().over(global_date_window()))
    )


def collect_ticker_series(
    df: DataFrame, value_col: str, min_days: int = 1
) -> DataFrame:
    """Collect date-ordered `dates` and `values` arrays for tickers with at least `min_days` rows."""
    history = sort_array(collect_list(struct("trade_date", value_col)))
    return (
        df.repartition("ticker")
        .groupBy("ticker")
        .agg(history.alias("history"))
        .filter(size("history") >= min_days)
        .selectExpr(
            "ticker",
            "history.trade_date AS dates",
            f"history.`{value_col}` AS `values`",
        )
    )


def with_moving_averages(
    df: DataFrame, value_col: str, periods: Sequence[int], prefix: str
) -> DataFrame:
    """Add `<prefix>_<n>`, the mean of the ticker's last n values; null until n values exist.

    Spark recomputes a sliding frame's sum for every row, so this uses one short sliding frame and
    builds longer sums from lagged partial sums. Nothing is subtracted, so an outlier causes no
    residual rounding error after it leaves the window.
    """
    step = gcd(*periods)
    window = ticker_date_window()
    short_sum = when(
        row_number().over(window) >= step,
        F.sum(value_col).over(window.rowsBetween(1 - step, 0)),
    )
    lagged_sums = [
        F.lag("_short_sum", lag).over(window) for lag in range(0, max(periods), step)
    ]
    return (
        df.withColumn("_short_sum", short_sum)
        .withColumns(
            {
                f"{prefix}_{n}": reduce(add, lagged_sums[: n // step]) / n
                for n in periods
            }
        )
        .drop("_short_sum")
    )


def with_trailing_extremes(df: DataFrame, value_col: str, days: int) -> DataFrame:
    """Add `trailing_high` and `trailing_low` over the ticker's preceding `days` calendar days.

    Dates are split into blocks of `days` days. A row's window is the prefix of its own block before
    its offset plus the suffix of the previous block starting at that offset. Both use a running
    min/max, so the cost per row does not grow with `days`.
    """
    blocked_df = repartition_by_size(df, "ticker").withColumns(
        {
            "_block": expr(f"floor(unix_date(trade_date) / {days})"),
            "_offset": expr(f"pmod(unix_date(trade_date), {days})"),
        }
    )
    prefix_window = (
        Window.partitionBy("ticker", "_block")
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    highs = [F.max(value_col).over(prefix_window)]
    lows = [F.min(value_col).over(prefix_window)]
    # Blocks are paired as (0, 1), (2, 3), ... and as (1, 2), (3, 4), ... In exactly one of the two
    # pairings, a row's block comes second and shares a window partition with the previous block.
    for shift in (0, 1):
        pair_col = f"_pair_{shift}"
        blocked_df = blocked_df.withColumn(
            pair_col, expr(f"floor((_block + {shift}) / 2)")
        )
        is_first_block = expr(f"pmod(_block + {shift}, 2) = 0")
        suffix_window = Window.partitionBy("ticker", pair_col).orderBy(desc("_offset"))
        first_block_value = when(is_first_block, col(value_col))
        highs.append(
            when(~is_first_block, F.max(first_block_value).over(suffix_window))
        )
        lows.append(when(~is_first_block, F.min(first_block_value).over(suffix_window)))
    return blocked_df.select(
        *df.columns,
        greatest(*highs).alias("trailing_high"),
        least(*lows).alias("trailing_low"),
    )
