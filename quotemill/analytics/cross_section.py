"""Daily and monthly cross-sectional analytics across all tickers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, max_by, row_number, trunc

from quotemill.operators.ordering import exact_median, with_running_totals
from quotemill.operators.timeseries import (
    global_date_window,
    ticker_date_window,
    with_trailing_extremes,
)

# 52 weeks, in calendar days.
YEAR_DAYS = 364


def rank_top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank daily top gainers and losers. Each task keeps only its local top N before shuffling."""
    window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("return_pct").desc(), "ticker"
    )
    return (
        returns.filter("return_pct != 0")
        .withColumn("side", expr("if(return_pct > 0, 'gainer', 'loser')"))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= top_n)
        .select("trade_date", "side", "place", "ticker", "return_pct")
    )


def compute_market_breadth(closes: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, 52-week highs and lows, and the advance-decline line."""
    net_advances = F.sum(col("advancers") - col("decliners"))
    return (
        with_trailing_extremes(closes, "close_price", YEAR_DAYS)
        .withColumn("previous_close", lag("close_price").over(ticker_date_window()))
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_tickers"),
            expr("count_if(close_price > previous_close) AS advancers"),
            expr("count_if(close_price < previous_close) AS decliners"),
            expr("count_if(close_price > trailing_high) AS new_highs"),
            expr("count_if(close_price < trailing_low) AS new_lows"),
        )
        .withColumn("ad_line", net_advances.over(global_date_window()))
    )


def compute_momentum_quintiles(
    closes: DataFrame, lookback_months: int = 6
) -> DataFrame:
    """Compute monthly momentum quintiles and each quintile's median next-month return."""
    month_window = ticker_date_window("month_no")

    def get_month_close(offset: int) -> Column:
        return F.max("month_close").over(month_window.rangeBetween(offset, offset))

    signals = (
        closes.repartition("ticker")
        .groupBy("ticker", trunc("trade_date", "month").alias("month_start"))
        .agg(max_by("close_price", "trade_date").alias("month_close"))
        .withColumn("month_no", expr("12 * year(month_start) + month(month_start)"))
        .select(
            "ticker",
            "month_start",
            (col("month_close") / get_month_close(-lookback_months) - 1).alias(
                "momentum"
            ),
            (get_month_close(1) / col("month_close") - 1).alias("next_return"),
        )
        .filter("momentum IS NOT NULL")
    )
    ranked = with_running_totals(
        signals, ["month_start"], ["momentum", "ticker"]
    ).withColumn("quintile", expr("int(1 + 5 * (position - 1) DIV group_size)"))
    # Rows are already ranked by momentum, so compute each quintile's median positions directly.
    bounds_sum = "((quintile - 1) * group_size + 4) DIV 5 + 1 + (quintile * group_size + 4) DIV 5"
    is_median_row = f"abs(2 * position - ({bounds_sum})) <= 1"
    keys = ["month_start", "quintile"]
    quintiles = ranked.groupBy(*keys).agg(
        count("*").alias("n_tickers"),
        expr(f"avg(momentum) FILTER (WHERE {is_median_row}) AS median_momentum"),
    )
    forward_returns = exact_median(ranked, keys, "next_return", "median_next_return")
    return quintiles.join(forward_returns, keys, "left")
