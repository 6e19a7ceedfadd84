"""Nearest-centroid classifier that predicts a ticker's sector from its daily returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
)

from quotemill.learning.evaluation import EvaluationResult
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import with_running_totals
from quotemill.session import checkpoint

MIN_DAYS = 60

# Every fifth labelled ticker, in ticker order, is held out.
HOLD_OUT_EVERY = 5

_MAX_DEVIATIONS = 3


def _market_adjusted_moves(returns: DataFrame) -> DataFrame:
    """Standardise returns and subtract the daily market mean, which masks sector differences."""
    ticker_window = Window.partitionBy("ticker")
    z_score = try_divide(
        col("return_pct") - avg("return_pct").over(ticker_window),
        stddev_pop("return_pct").over(ticker_window),
    )
    standardised = checkpoint(
        returns.withColumns(
            {"score": z_score, "n_days": count("*").over(ticker_window)}
        )
        .filter(col("n_days") >= MIN_DAYS)
        .selectExpr(
            "ticker",
            "trade_date",
            f"least(greatest(coalesce(score, 0), -{_MAX_DEVIATIONS}), {_MAX_DEVIATIONS}) AS score",
        )
    )
    # Safe to broadcast: there is only one row per trading date.
    market_means = standardised.groupBy("trade_date").agg(avg("score").alias("market"))
    return standardised.join(broadcast(market_means), "trade_date").selectExpr(
        "ticker", "trade_date", "score - market AS move"
    )


def _split(tickers: DataFrame, profiles: DataFrame) -> DataFrame:
    ticker_sectors = tickers.join(profiles, "ticker", "left").selectExpr(
        "ticker", "sector AS known_sector", "sector IS NULL AS is_unknown"
    )
    split_expr = f"""CASE WHEN is_unknown THEN 'unknown'
        WHEN position % {HOLD_OUT_EVERY} = 0 THEN 'test' ELSE 'train' END"""
    return with_running_totals(ticker_sectors, ["is_unknown"], ["ticker"]).selectExpr(
        "ticker", f"{split_expr} AS split", "known_sector"
    )


def _centroids(adjusted_returns: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute L2-normalised centroids of the training set, with one `weight` per sector and date."""
    l2_norm = sqrt(F.sum(col("joint") ** 2).over(Window.partitionBy("sector")))
    return (
        adjusted_returns.join(train_df, "ticker")
        .groupBy(col("known_sector").alias("sector"), "trade_date")
        .agg(expr("sum(move) / sqrt(count(*)) AS joint"))
        .select("sector", "trade_date", try_divide("joint", l2_norm).alias("weight"))
    )


def predict_sectors(returns: DataFrame, profiles: DataFrame) -> EvaluationResult:
    """Predict a sector for each ticker with enough returns and compute holdout accuracy.

    Tickers with no dates in common with the training set fall back to its most frequent sector.
    """
    adjusted_returns = _market_adjusted_moves(returns)
    ticker_splits = checkpoint(
        _split(adjusted_returns.select("ticker").distinct(), profiles)
    )
    train_df = ticker_splits.filter("split = 'train'")
    sector_counts = (
        train_df.groupBy("known_sector").count().orderBy(desc("count"), "known_sector")
    )
    fallback = lit((sector_counts.first() or [None])[0]).cast("string")
    centroids = checkpoint(_centroids(adjusted_returns, train_df))
    nearest_sectors = (
        lookup_join(
            adjusted_returns, centroids, ["trade_date"], "inner", spread_by=["ticker"]
        )
        .groupBy("ticker", "sector")
        .agg(expr("sum(move * weight) AS likeness"))
        .groupBy("ticker")
        .agg(expr("max(struct(likeness, sector)).sector AS nearest"))
    )
    predictions = ticker_splits.join(nearest_sectors, "ticker", "left").select(
        *ticker_splits.columns, coalesce("nearest", fallback).alias("predicted_sector")
    )
    predictions = checkpoint(predictions)
    scores = predictions.filter("split = 'test'").selectExpr(
        "count(*) AS n_tested", "avg(int(predicted_sector = known_sector)) AS accuracy"
    )
    return EvaluationResult(predictions, scores)
