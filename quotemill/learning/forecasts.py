"""Next-day forecasts from a global model shared by all tickers.

To avoid look-ahead bias, features are trailing averages that exclude the current day, and models
train only on dates before those they predict. Without training data, forecasts use the baseline.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    row_number,
    struct,
    trunc,
    when,
)

from quotemill.learning.evaluation import EvaluationResult
from quotemill.operators.timeseries import ticker_date_window
from quotemill.session import checkpoint, run_concurrently
from quotemill.warehouse.layout import BAR_KEY

WARM_UP_DAYS = 20

# A day, a week and a month of trading, as in Corsi's heterogeneous autoregression (2009).
HORIZONS = (1, 5, WARM_UP_DAYS)

# Clip daily returns to this percentage in features, so one outlier cannot skew a monthly mean.
MOVE_CAP_PCT = 10.0

_RIDGE_PENALTY = 1e-4
_MAX_LOG_ODDS = 10.0


def _trailing_mean(value: Column, days: int | None = None) -> Column:
    """Return the mean over the ticker's previous `days` rows, or all previous rows by default."""
    start = -days if days else Window.unboundedPreceding
    return avg(value).over(ticker_date_window().rowsBetween(start, -1))


def _trailing_means(value: Column, prefix: str) -> dict[str, Column]:
    means = {f"{prefix}_{days}": _trailing_mean(value, days) for days in HORIZONS}
    return {**means, f"{prefix}_ever": _trailing_mean(value)}


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def _build_examples(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add `columns`, drop warm-up rows and checkpoint for reuse in training and scoring."""
    numbered = df.withColumns(
        {**columns, "day_no": row_number().over(ticker_date_window())}
    )
    return checkpoint(
        numbered.filter(col("day_no") > WARM_UP_DAYS).select(*BAR_KEY, *columns)
    )


def _fit(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a linear model to `actual` and return its linear predictor as a column expression."""
    vector = array_to_vector(array(*feature_cols)).alias("features")
    model = estimator.fit(
        train_df.select(vector, col("actual").cast("double").alias("label"))
    )
    terms = (
        float(weight) * col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _fit_and_evaluate_regression(
    examples: DataFrame, feature_cols: Sequence[str], test_from: date, floor: float
) -> EvaluationResult:
    """Fit on dates before `test_from`, predict the rest, and compare with the `baseline` column."""
    train_df = examples.filter(col("trade_date") < test_from)
    training_mean = train_df.agg(avg("actual")).first()[0]
    if training_mean is None:
        predicted = col("baseline")
    else:
        predicted = _fit(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
            train_df,
            feature_cols,
        )

    predictions = examples.filter(col("trade_date") >= test_from).select(
        *BAR_KEY,
        "actual",
        "baseline",
        greatest(predicted, lit(floor)).alias("predicted"),
    )
    forecasts = {
        "model_mse": col("predicted"),
        "baseline_mse": col("baseline"),
        "training_mean_mse": lit(training_mean),
    }
    mse_exprs = (
        avg((col("actual") - value) ** 2).alias(name)
        for name, value in forecasts.items()
    )
    return EvaluationResult(
        predictions, predictions.agg(count("*").alias("n_tested"), *mse_exprs)
    )


def forecast_move_size(returns: DataFrame, test_from: date) -> EvaluationResult:
    """Forecast the absolute daily return, using its trailing one-month mean as the baseline."""
    abs_return = F.abs("return_pct")
    features = _trailing_means(_clip(abs_return, MOVE_CAP_PCT), "size")
    columns = {
        "actual": abs_return,
        "baseline": _trailing_mean(abs_return, WARM_UP_DAYS),
        **features,
    }
    return _fit_and_evaluate_regression(
        _build_examples(returns, columns), list(features), test_from, floor=0.0
    )


def forecast_volume(volumes: DataFrame, test_from: date) -> EvaluationResult:
    """Forecast log trading volume, using the previous bar's value as the baseline."""
    log_volume = log("volume")
    features = _trailing_means(log_volume, "level")
    columns = {
        "actual": log_volume,
        "baseline": _trailing_mean(log_volume, 1),
        **features,
    }
    return _fit_and_evaluate_regression(
        _build_examples(volumes, columns), list(features), test_from, floor=0.0
    )


def _log_loss(probability_col: str) -> Column:
    return expr(f"-avg(ln(if(went_up, {probability_col}, 1 - {probability_col})))")


def walk_forward_direction(returns: DataFrame, test_from: date) -> EvaluationResult:
    """Forecast the probability of an up day, retraining at the start of every quarter.

    Each fold is compared with a baseline that predicts the training set's up-day base rate.
    """
    clipped_return = _clip(col("return_pct"), MOVE_CAP_PCT)
    features = {
        **_trailing_means(clipped_return, "move"),
        "size": _trailing_mean(F.abs(clipped_return), WARM_UP_DAYS),
        "up_share": _trailing_mean((clipped_return > 0).cast("double")),
    }
    quarter = trunc("trade_date", "quarter")
    examples = _build_examples(
        returns, {"fold_start": quarter, "actual": clipped_return > 0, **features}
    )
    quarter_stats = (
        examples.groupBy("fold_start")
        .agg(
            count("*").alias("days"),
            count_if("actual").alias("up_days"),
            F.max("trade_date").alias("last_date"),
        )
        .collect()
    )

    def fit_fold(fold_start: date) -> Column:
        n_days = sum(q.days for q in quarter_stats if q.fold_start < fold_start)
        n_up_days = sum(q.up_days for q in quarter_stats if q.fold_start < fold_start)
        # Laplace smoothing keeps the base rate strictly between 0 and 1.
        probability = base_rate = lit((n_up_days + 1) / (n_days + 2))
        if 0 < n_up_days < n_days:
            estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5)
            log_odds = _fit(
                estimator,
                examples.filter(col("trade_date") < fold_start),
                list(features),
            )
            probability = 1 / (1 + exp(-_clip(log_odds, _MAX_LOG_ODDS)))
        forecast = struct(
            probability.alias("probability"), base_rate.alias("base_rate")
        )
        return when(col("fold_start") == fold_start, forecast)

    fold_tasks = [
        partial(fit_fold, q.fold_start)
        for q in quarter_stats
        if q.last_date >= test_from
    ]
    null_forecast = lit(None).cast("struct<probability: double, base_rate: double>")
    forecast = reduce(
        coalesce, run_concurrently(returns.sparkSession, *fold_tasks), null_forecast
    )
    predictions = (
        examples.filter(col("trade_date") >= test_from)
        .withColumn("forecast", forecast)
        .selectExpr(*BAR_KEY, "fold_start", "actual AS went_up", "forecast.*")
    )
    scores = predictions.groupBy("fold_start").agg(
        count("*").alias("n_tested"),
        _log_loss("probability").alias("model_log_loss"),
        _log_loss("base_rate").alias("base_rate_log_loss"),
    )
    return EvaluationResult(predictions.drop("base_rate"), scores)
