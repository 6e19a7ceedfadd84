"""Performance, indices and weights by sector.

Sectors can be heavily skewed, so ticker-level rows within a sector are always aggregated or
range-partitioned. Windows partitioned by sector process only one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    expr,
    lag,
    last,
    lit,
    product,
    struct,
    trunc,
)

from quotemill.functions.statistics import correlation
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import exact_median, with_running_totals
from quotemill.operators.timeseries import ticker_date_window

TRADED_VALUE = "if(volume > 0, close_price * volume, NULL)"

# Close-to-close ratios outside this range imply a split or bad data and are excluded from indices.
PLAUSIBLE_RATIO = (0.25, 1.75)


def aggregate_daily_returns(sector_returns: DataFrame) -> DataFrame:
    """Compute the mean, median and turnover-weighted return per date and sector."""
    keys = ["trade_date", "sector"]
    weighted_return = (
        f"try_divide(sum(return_pct * {TRADED_VALUE}), sum({TRADED_VALUE}))"
    )
    means = sector_returns.groupBy(struct(*keys).alias("sector_day")).agg(
        count("*").alias("n_tickers"),
        avg("return_pct").alias("mean_return_pct"),
        expr(f"{weighted_return} AS weighted_return_pct"),
    )
    medians = exact_median(sector_returns, keys, "return_pct", "median_return_pct")
    # Use a struct as a null-safe join key so rows with a null sector also match.
    return means.join(
        medians.withColumn("sector_day", struct(*keys)), "sector_day"
    ).select(
        *keys,
        "n_tickers",
        "mean_return_pct",
        "median_return_pct",
        "weighted_return_pct",
    )


def build_monthly_cube(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a monthly cube over sector and market cap tier, with subtotals and grand totals.

    Each ticker has one sector and one tier, so after pre-aggregating by ticker and month, row
    counts equal distinct ticker counts. Only the finest-grain cells are expanded into subtotals.
    """
    measure_cols = ("n_bars", "n_tickers", "n_returns", "return_sum", "traded_value")
    base_aggregates = (
        bars.groupBy("ticker", trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_bars"),
            lit(1).alias("n_tickers"),
            count("return_pct").alias("n_returns"),
            F.sum("return_pct").alias("return_sum"),
            expr(f"sum({TRADED_VALUE}) AS traded_value"),
        )
        .join(profiles, "ticker", "left")
        .groupBy("month_start", "sector", "market_cap_tier")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    dimension_sets = (
        ["sector", "market_cap_tier"],
        ["sector"],
        ["market_cap_tier"],
        [],
    )
    grouping_sets = [["month_start", *columns] for columns in dimension_sets]
    totals = base_aggregates.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        expr("array('sector_tier', 'sector', 'tier', 'all')[grouping_id()] AS grain"),
        *(F.sum(name).alias(name) for name in measure_cols),
    )
    return totals.selectExpr(
        "month_start",
        "grain",
        "sector",
        "market_cap_tier",
        "n_bars",
        "n_tickers",
        "try_divide(return_sum, n_returns) AS mean_return_pct",
        "coalesce(traded_value, 0D) AS traded_value",
    )


def compute_chained_index(closes: DataFrame, members: DataFrame) -> DataFrame:
    """Compute a chain-linked, capitalisation-weighted price index per sector, with base 100.

    Share counts are not stored, so they are derived from the current market cap and latest close.
    """
    window = ticker_date_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_closes = closes.withColumns(
        {
            "previous_close": lag("close_price").over(window),
            "last_close": last("close_price").over(unbounded_window),
        }
    ).filter((col("close_price") / col("previous_close")).between(*PLAUSIBLE_RATIO))
    factor = "try_divide(sum(shares * close_price), sum(shares * previous_close))"
    cumulative_window = Window.partitionBy("sector").orderBy("trade_date")
    return (
        valid_closes.join(members, "ticker")
        .withColumn("shares", col("market_cap") / col("last_close"))
        .groupBy("sector", "trade_date")
        .agg(count("*").alias("n_members"), expr(f"{factor} AS day_factor"))
        .withColumn("index_level", 100 * product("day_factor").over(cumulative_window))
    )


def compute_correlation_matrix(
    sector_returns: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute the pairwise covariance and correlation of daily mean sector returns.

    Returns are pre-aggregated by sector, so the self-join yields one row per sector pair and date.
    """
    means = (
        sector_returns.filter("sector IS NOT NULL")
        .groupBy("trade_date", "sector")
        .agg(avg("return_pct"))
    )
    left, right = (
        means.toDF("trade_date", f"sector_{side}", f"return_{side}") for side in "ab"
    )
    return (
        left.join(right, "trade_date")
        .filter("sector_a <= sector_b")
        .groupBy("sector_a", "sector_b")
        .agg(
            count("*").alias("n_days"),
            covar_samp("return_a", "return_b").alias("covariance"),
            expr(f"{correlation('return_a', 'return_b')} AS correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def compute_capped_weights(
    members: DataFrame, max_weight_multiple: float = 5
) -> DataFrame:
    """Compute market cap weights per sector, capped at `max_weight_multiple` times equal weight.

    Iteratively redistributing excess weight leaves the largest members at the cap and the rest
    scaled by a common factor. For each member, compute a candidate factor assuming it is the
    largest uncapped member. Incorrect candidates can only underestimate the factor, so taking the
    maximum gives the exact result without iteration.
    """
    ranked = with_running_totals(
        members, ["sector"], ["market_cap", "ticker"], {"cap_so_far": col("market_cap")}
    ).withColumn("ceiling", max_weight_multiple / col("group_size"))
    sector_stats = ranked.groupBy("sector").agg(
        F.sum("market_cap").alias("sector_cap"),
        expr("max((1 - ceiling * (group_size - position)) / cap_so_far) AS factor"),
    )
    return lookup_join(
        ranked, sector_stats, ["sector"], "inner", spread_by=["ticker"]
    ).selectExpr(
        "ticker",
        "sector",
        "market_cap / sector_cap AS raw_weight",
        "least(ceiling, factor * market_cap) AS weight",
    )
