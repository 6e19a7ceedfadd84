"""Market analytics queries that run against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    comovement,
    cross_section,
    fundamentals,
    risk,
    sectors,
    sketches,
    trends,
)
from quotemill.models import current
from quotemill.sources.snapshot import Snapshot
from quotemill.warehouse.environment import Warehouse


def _closes(spark: SparkSession, folder: str) -> DataFrame:
    return current.get_current_closes(Snapshot(spark, folder).prices)


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    return current.get_valid_returns(Snapshot(spark, folder).prices)


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return current.get_current_profiles(Snapshot(spark, folder).profiles)


def _sector_returns(spark: SparkSession, folder: str) -> DataFrame:
    return current.with_sector(_returns(spark, folder), _profiles(spark, folder))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return comovement.build_return_vectors(_returns(spark, folder))


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute close-to-close and cumulative returns with 20-, 50- and 200-day moving averages."""
    return trends.compute_price_trends(_closes(spark, folder))


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages and the MACD signal over each ticker's full history."""
    return trends.compute_macd(_closes(spark, folder))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily bars into monthly bars with month-over-month returns."""
    return trends.aggregate_monthly_bars(
        current.get_current_bars(Snapshot(spark, folder).prices)
    )


def filled_price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a panel of closing prices, forward-filling missing trading days."""
    return trends.forward_fill_closes(_closes(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a ticker's volume exceeded five times its trailing median."""
    return trends.detect_volume_spikes(
        current.get_traded_volumes(Snapshot(spark, folder).prices)
    )


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling annualised volatility and historical value at risk."""
    return risk.compute_rolling_risk(_returns(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    return risk.compute_max_drawdowns(_closes(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's beta, alpha and R-squared against the equal-weighted market."""
    return risk.compute_market_beta(_returns(spark, folder))


def adaptive_return_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-ticker bounds for the data quality check on returns."""
    return risk.compute_sigma_clipped_bounds(_returns(spark, folder))


def sector_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sector's daily mean, median and turnover-weighted return."""
    return sectors.aggregate_daily_returns(_sector_returns(spark, folder))


def sector_tier_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly dashboard totals by sector and market cap tier, with subtotals."""
    bars = current.get_bars_with_returns(Snapshot(spark, folder).prices)
    return sectors.build_monthly_cube(bars, _profiles(spark, folder))


def sector_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chain-linked, capitalisation-weighted price index for each sector."""
    members = current.get_index_members(_profiles(spark, folder))
    return sectors.compute_chained_index(_closes(spark, folder), members)


def sector_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the covariance and correlation matrices of daily sector returns."""
    return sectors.compute_correlation_matrix(_sector_returns(spark, folder))


def capped_index_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sector index weights by market cap, capped at five times the equal weight."""
    return sectors.compute_capped_weights(
        current.get_index_members(_profiles(spark, folder))
    )


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers and losers with their sectors."""
    movers = cross_section.rank_top_movers(_returns(spark, folder))
    return current.with_sector(movers, _profiles(spark, folder)).select(
        "trade_date", "side", "place", "ticker", "sector", "return_pct"
    )


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily advancers, decliners, 52-week highs and lows, and the advance-decline line."""
    return cross_section.compute_market_breadth(_closes(spark, folder))


def momentum_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly quintiles of six-month momentum and their median next-month returns."""
    return cross_section.compute_momentum_quintiles(_closes(spark, folder))


def latest_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest stored income statements for each ticker."""
    return fundamentals.get_latest_statements(Snapshot(spark, folder).statements)


def financial_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute margins and year-over-year revenue growth from annual statements."""
    return fundamentals.compute_financial_ratios(Snapshot(spark, folder).statements)


def price_earnings_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each close to the latest prior annual earnings and compute the P/E ratio."""
    statements = Snapshot(spark, folder).statements
    return fundamentals.compute_pe_ratios(_closes(spark, folder), statements)


def similar_ticker_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticker pairs with highly similar daily returns, such as a company's share classes."""
    return comovement.find_similar_pairs(_vectors(spark, folder))


def comovement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster correlated tickers within each sector to identify concentrated exposure."""
    vectors = current.with_sector(_vectors(spark, folder), _profiles(spark, folder))
    return comovement.cluster_tickers(vectors)


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's loading on the first principal component of daily returns."""
    return comovement.compute_factor_loadings(_vectors(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns by sector and year."""
    return sketches.estimate_return_quantiles(_sector_returns(spark, folder))


def approx_active_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct traded tickers per month, quarter and year from stored daily sketches."""
    daily_sketches = sketches.daily_activity(Snapshot(spark, folder).prices)
    stored_sketches = Warehouse.sandbox(spark).replace(
        sketches.DAILY_ACTIVITY, daily_sketches
    )
    return sketches.estimate_active_tickers(stored_sketches)


def approx_heavy_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter tickers in each month's raw rows, which may indicate a runaway loader."""
    return sketches.find_heavy_hitters(Snapshot(spark, folder).prices)
