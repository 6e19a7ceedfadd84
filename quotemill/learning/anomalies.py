"""Anomaly scoring of stored bars against per-ticker baselines.

Each bar yields several signals, each sensitive to a different kind of bad data. The median and
spread of each signal are estimated per ticker from its current bars; quantiles are used because
the training data also contains the outliers. A bar's score is its largest absolute robust z-score
across all signals.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sort_array,
    struct,
    try_element_at,
    when,
)

from quotemill.functions.numbers import is_finite
from quotemill.models.current import get_current_bars, with_sector
from quotemill.operators.joins import salted_join
from quotemill.operators.timeseries import ticker_date_window
from quotemill.schemas import PRICE_COLUMNS
from quotemill.session import checkpoint, repartition_by_size
from quotemill.warehouse.layout import BAR_KEY

# A signal that cannot be computed, due to a null or non-positive input, gets the maximum score.
MAX_SCORE = 100.0
ANOMALY_THRESHOLD = 10.0

# Rolling window radius in days. Kept small for closes so that stock splits are not flagged.
_CLOSE_REACH, _VOLUME_REACH = 2, 10

# Interdecile range of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563
_MIN_SPREAD = 0.001

# Broadcast daily sector returns up to this many sectors; the trading calendar bounds their size.
_MAX_BROADCAST_SECTORS = 500

_MOVE = "ln(close_price) - ln(open_price)"
_RANGE = "ln(high_price) - ln(low_price)"
_SPAN = (
    f"ln(greatest({', '.join(PRICE_COLUMNS)})) - ln(least({', '.join(PRICE_COLUMNS)}))"
)
_SIGNALS = {
    "move": f"{_MOVE} - coalesce(sector_move, 0)",
    "range": _RANGE,
    "containment": f"{_SPAN} - ({_RANGE})",
    "level": "ln(close_price) - ln(coalesce(nearby_close, close_price))",
    "volume": "ln(volume) - ln(coalesce(nearby_volume, volume))",
}
_CONTEXT = ("sector_move", "nearby_close", "nearby_volume")


def _finite_or_null(sql: str) -> Column:
    return expr(f"if({is_finite(sql)}, {sql}, NULL)")


def _quantile(sorted_array: str, probability: float) -> str:
    return f"get({sorted_array}, int(size({sorted_array}) * {probability}))"


def _sorted_window_values(value: str, radius: int) -> Column:
    window = ticker_date_window().rowsBetween(-radius, radius)
    return sort_array(collect_list(expr(value)).over(window))


def _add_bar_context(
    raw_prices: DataFrame, profiles: DataFrame, min_sector_size: int
) -> DataFrame:
    """Add the sector's median return and rolling close and volume medians to the current bars."""
    bars = with_sector(get_current_bars(raw_prices), profiles).withColumn(
        "sector_day", struct("sector", "trade_date")
    )
    median_return = percentile_approx(_finite_or_null(_MOVE), 0.5, 100)
    sector_returns = bars.groupBy("sector_day").agg(
        when(count("*") >= min_sector_size, median_return).alias("sector_move")
    )
    if profiles.select("sector").distinct().count() <= _MAX_BROADCAST_SECTORS:
        sector_returns = broadcast(sector_returns)
    window_columns = {
        "closes": _sorted_window_values("close_price", _CLOSE_REACH),
        "volumes": _sorted_window_values("if(volume > 0, volume, NULL)", _VOLUME_REACH),
    }
    return (
        repartition_by_size(bars.join(sector_returns, "sector_day"), "ticker")
        .withColumns(window_columns)
        .selectExpr(
            *BAR_KEY,
            *PRICE_COLUMNS,
            "volume",
            "sector_move",
            f"{_quantile('closes', 0.5)} AS nearby_close",
            f"{_quantile('volumes', 0.5)} AS nearby_volume",
        )
    )


def _compute_ticker_baselines(bars: DataFrame, min_bars: int) -> DataFrame:
    """Aggregate all scoring inputs into one row per ticker, so raw rows are joined only once.

    `contexts` maps each date to its context, so the trading calendar bounds its size. Tickers with
    at least `min_bars` bars have `has_norms` set and get `<signal>_centre` and `<signal>_spread`.
    """
    signal_arrays = (
        sort_array(collect_list(_finite_or_null(sql))).alias(n)
        for n, sql in _SIGNALS.items()
    )
    contexts = map_from_entries(collect_list(struct("trade_date", struct(*_CONTEXT))))
    medians = {f"{name}_centre": _quantile(name, 0.5) for name in _SIGNALS}
    spreads = {
        f"{name}_spread": f"({_quantile(name, 0.9)} - {_quantile(name, 0.1)}) / {_DECILE_RANGE}"
        for name in _SIGNALS
    }
    stat_exprs = (
        f"if(has_norms, {sql}, NULL) AS {n}" for n, sql in (medians | spreads).items()
    )
    return (
        bars.groupBy("ticker")
        .agg(
            (count("*") >= min_bars).alias("has_norms"),
            contexts.alias("contexts"),
            *signal_arrays,
        )
        .selectExpr("ticker", "has_norms", "contexts", *stat_exprs)
    )


def _score_signal(signal: str, market_baseline: Row) -> Column:
    median, spread = (
        coalesce(stat_column, lit(market_baseline[stat_column]))
        for stat_column in (f"{signal}_centre", f"{signal}_spread")
    )
    deviation = _finite_or_null(_SIGNALS[signal]) - coalesce(median, lit(0))
    score = least(F.abs(deviation) / greatest(spread, lit(_MIN_SPREAD)), lit(MAX_SCORE))
    return struct(score.alias("anomaly_score"), lit(signal).alias("signal"))


def score_bars(
    raw_prices: DataFrame,
    profiles: DataFrame,
    min_bars: int = 30,
    min_sector_size: int = 5,
) -> DataFrame:
    """Return every raw row with its `anomaly_score`, highest-scoring `signal` and `is_anomaly`.

    Tickers with fewer than `min_bars` bars have unreliable quantiles and fall back to the median
    baseline across tickers; `norm_basis` is then 'market' instead of 'ticker'. If a sector has
    fewer than `min_sector_size` bars on a day, its median return could come from the bar being
    scored, so it is not subtracted; `move_basis` is then 'absolute' instead of 'sector'.
    """
    baselines = checkpoint(
        _compute_ticker_baselines(
            _add_bar_context(raw_prices, profiles, min_sector_size), min_bars
        )
    )
    stat_columns = baselines.drop("ticker", "has_norms", "contexts").columns
    market_baseline = baselines.agg(
        *(percentile_approx(name, 0.5).alias(name) for name in stat_columns)
    ).first()

    salt_columns = ["trade_date", "_loaded_at", "volume"]
    joined = (
        salted_join(raw_prices, baselines, ["ticker"], "left", salt_columns)
        .withColumn("contexts", try_element_at("contexts", col("trade_date")))
        .select("*", "contexts.*")
    )
    top_signal = greatest(
        *(_score_signal(signal, market_baseline) for signal in _SIGNALS)
    )
    loaded_at = col("_loaded_at").alias("loaded_at")
    basis_columns = [
        expr("if(has_norms, 'ticker', 'market') AS norm_basis"),
        expr("nvl2(sector_move, 'sector', 'absolute') AS move_basis"),
    ]
    scored = joined.select(
        *BAR_KEY,
        *PRICE_COLUMNS,
        "volume",
        loaded_at,
        inline(array(top_signal)),
        *basis_columns,
    )
    return scored.withColumn("is_anomaly", col("anomaly_score") > ANOMALY_THRESHOLD)
