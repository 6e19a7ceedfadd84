"""Queries that train and apply machine learning models on a snapshot folder.

Holdout metrics are written to the audit layer of `warehouse`, which defaults to a new sandbox.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.learning import forecasts
from quotemill.learning.anomalies import score_bars
from quotemill.learning.evaluation import EvaluationResult
from quotemill.learning.garch import fit_garch
from quotemill.learning.sector_model import predict_sectors
from quotemill.learning.segments import segment_tickers
from quotemill.models.current import (
    get_current_profiles,
    get_traded_volumes,
    get_valid_returns,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.warehouse.environment import Warehouse

DEFAULT_TEST_FROM = date(2025, 10, 1)
DEFAULT_FIRST_FOLD = date(2025, 7, 1)


def _report_evaluation(
    evaluation: EvaluationResult, warehouse: Warehouse | None, model_name: str
) -> DataFrame:
    return evaluation.reported(
        warehouse or Warehouse.sandbox(evaluation.scores.sparkSession), model_name
    )


def sector_imputation(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each ticker's sector from its returns, including tickers with no known sector."""
    snapshot = Snapshot(spark, folder)
    returns = get_valid_returns(snapshot.prices)
    profiles = get_current_profiles(snapshot.profiles)
    return _report_evaluation(
        predict_sectors(returns, profiles), warehouse, "sector_model"
    )


def volatility_forecast(
    spark: SparkSession,
    folder: str,
    test_from: date = DEFAULT_TEST_FROM,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return actual and predicted absolute daily returns from `test_from` onwards."""
    evaluation = forecasts.forecast_move_size(
        get_valid_returns(Snapshot(spark, folder).prices), test_from
    )
    return _report_evaluation(evaluation, warehouse, "move_size").drop("baseline")


def volume_forecast(
    spark: SparkSession,
    folder: str,
    test_from: date = DEFAULT_TEST_FROM,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return actual, previous and predicted log volume for each bar from `test_from` onwards."""
    volumes = get_traded_volumes(Snapshot(spark, folder).prices)
    return _report_evaluation(
        forecasts.forecast_volume(volumes, test_from), warehouse, "volume"
    )


def direction_walk_forward(
    spark: SparkSession,
    folder: str,
    test_from: date = DEFAULT_FIRST_FOLD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast the probability of an up day, retraining quarterly without look-ahead bias."""
    returns = get_valid_returns(Snapshot(spark, folder).prices)
    return _report_evaluation(
        forecasts.walk_forward_direction(returns, test_from), warehouse, "direction"
    )


def garch_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) volatility model for each ticker with at least a year of returns."""
    return fit_garch(get_valid_returns(Snapshot(spark, folder).prices))


def ticker_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tickers into five segments by return, risk and liquidity."""
    return segment_tickers(get_valid_returns(Snapshot(spark, folder).prices))


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each stored bar to catch bad data that passes quality checks."""
    snapshot = Snapshot(spark, folder)
    return score_bars(snapshot.prices, get_current_profiles(snapshot.profiles))
