"""Tests for ML models: holdout accuracy, look-ahead bias and degenerate inputs."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, exp

from quotemill.learning import forecasts, queries
from quotemill.learning.anomalies import score_bars
from quotemill.learning.garch import fit_garch
from quotemill.learning.sector_model import predict_sectors
from quotemill.learning.segments import segment_tickers
from quotemill.models.current import get_current_profiles
from quotemill.models.duckdb_sql import BARS, RETURNS
from quotemill.sources.snapshot import Snapshot
from tests.comparing import assert_matches_sql, duckdb_rows
from tests.costs import random_bars
from tests.rows import (
    NAN,
    RUN_AT,
    bar,
    bars,
    collect_by_key,
    make_df,
    march,
    profile,
    profiles,
    make_returns_df,
)

WARMUP_FILTER = (
    "QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date) > 20"
)


def test_volatility_forecast_beats_both_baselines(spark, market):
    examples_sql = f"""(
        SELECT ticker, trade_date, abs(return_pct) AS actual, avg(abs(return_pct)) OVER (
            PARTITION BY ticker ORDER BY trade_date
            ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS past
        FROM {RETURNS} {WARMUP_FILTER})"""
    holdout_sql = f"FROM {examples_sql} WHERE trade_date >= '2025-10-01'"
    train_mean_sql = (
        f"(SELECT avg(actual) FROM {examples_sql} WHERE trade_date < '2025-10-01')"
    )
    baseline_mse_sql = f"SELECT least(avg((actual - past) ** 2), avg((actual - {train_mean_sql}) ** 2)) {holdout_sql}"

    result_df = queries.volatility_forecast(spark, market)
    assert_matches_sql(
        result_df.drop("predicted"), f"SELECT * EXCLUDE (past) {holdout_sql}", market
    )
    mse, min_prediction = result_df.selectExpr(
        "avg(pow(actual - predicted, 2))", "min(predicted)"
    ).first()
    assert mse < duckdb_rows(baseline_mse_sql, market)[0][0] and min_prediction >= 0


def test_volume_forecast_beats_naive_baseline(spark, market):
    result_df = queries.volume_forecast(spark, market)
    examples_sql = f"""
        SELECT ticker, trade_date, ln(volume) AS actual,
            lag(ln(volume)) OVER (PARTITION BY ticker ORDER BY trade_date) AS baseline
        FROM {BARS} WHERE volume > 0 {WARMUP_FILTER} AND trade_date >= '2025-10-01'"""
    assert_matches_sql(result_df.drop("predicted"), examples_sql, market)
    mse_ratio_sql = "avg(pow(actual - predicted, 2)) / avg(pow(actual - baseline, 2))"
    assert result_df.selectExpr(mse_ratio_sql).first()[0] < 0.95


def test_direction_forecast_is_calibrated(spark, market):
    result_df = queries.direction_walk_forward(spark, market)
    examples_sql = f"""
        SELECT ticker, trade_date, date_trunc('quarter', trade_date)::DATE AS fold_start,
            return_pct > 0 AS went_up
        FROM {RETURNS} {WARMUP_FILTER} AND trade_date >= '2025-07-01'"""
    assert_matches_sql(result_df.drop("probability"), examples_sql, market)
    log_loss = result_df.selectExpr(
        "-avg(ln(if(went_up, probability, 1 - probability)))"
    ).first()[0]
    assert 0.65 < log_loss < 0.70


@pytest.mark.parametrize(
    ("forecast", "output"),
    [
        (forecasts.forecast_move_size, "predicted"),
        (forecasts.forecast_volume, "predicted"),
        (forecasts.walk_forward_direction, "probability"),
    ],
)
class TestForecasts:
    def test_has_no_look_ahead_bias(self, forecast, output):
        returns = np.random.default_rng(6).normal(size=(4, 130))
        cutoff_date = date(2025, 1, 1) + timedelta(110)

        def collect_predictions(values) -> list[float]:
            history_df = make_returns_df(dict(zip("ABCD", values)))
            history_df = history_df.withColumn("volume", exp("return_pct") * 1000)
            predictions_df = forecast(history_df, date(2025, 4, 1)).predictions
            through_cutoff_df = predictions_df.where(col("trade_date") <= cutoff_date)
            return [
                row[output]
                for row in through_cutoff_df.orderBy("ticker", "trade_date").collect()
            ]

        expected = collect_predictions(returns)
        returns[:, 110:] = 5
        assert (
            collect_predictions(returns) == pytest.approx(expected)
            and len(expected) == 4 * 21
        )

    @pytest.mark.parametrize("test_from", [date(2025, 1, 1), date(2025, 4, 1)])
    def test_handles_empty_or_constant_training_data(self, forecast, output, test_from):
        result = forecast(make_returns_df({"A": [1.0] * 100}), test_from)
        values = [row[output] for row in result.predictions.collect()]
        upper_bound = 1 if output == "probability" else math.inf
        assert values and all(0 < value < upper_bound for value in values)
        assert sum(row.n_tested for row in result.scores.collect()) == len(values)

    def test_insufficient_history_returns_no_predictions(self, forecast, output):
        result = forecast(make_returns_df({"A": [1.0]}), date(2025, 1, 1))
        assert result.predictions.select(output).isEmpty()


def test_direction_model_learns_alternating_returns():
    alternating_df = make_returns_df({"A": [1.0, -1.0] * 100})
    for fold in forecasts.walk_forward_direction(
        alternating_df, date(2025, 4, 1)
    ).scores.collect():
        assert fold.model_log_loss < 0.1 < fold.base_rate_log_loss


@pytest.mark.usefixtures("many_tasks")
def test_sector_model_has_no_label_leakage():
    rng = np.random.default_rng(7)
    market_returns = rng.normal(size=150)
    sector_returns = rng.normal(size=(3, 150))
    true_sectors = {f"T{n:02}": n % 3 for n in range(63)}
    history_df = make_returns_df(
        {
            t: 2 * market_returns + sector_returns[s] + rng.normal(size=150)
            for t, s in true_sectors.items()
        }
    )
    labeled_tickers = list(true_sectors)[3:]
    holdout_tickers = labeled_tickers[4::5]

    def fit_and_predict(labels: dict):
        return predict_sectors(
            history_df, make_df("ticker string, sector string", labels.items())
        )

    labels = {ticker: str(true_sectors[ticker]) for ticker in labeled_tickers}
    assert tuple(fit_and_predict(labels).scores.first()) == (len(holdout_tickers), 1.0)
    predictions = collect_by_key(
        fit_and_predict(labels | dict.fromkeys(holdout_tickers, "leaked")).predictions
    )
    assert {
        t: int(row.predicted_sector) for t, row in predictions.items()
    } == true_sectors
    assert {t: row.split for t, row in predictions.items()} == {
        t: (
            "test"
            if t in holdout_tickers
            else "train" if t in labeled_tickers else "unknown"
        )
        for t in true_sectors
    }


def test_sector_prediction_falls_back_on_degenerate_input():
    history_df = make_returns_df(
        {"A": [1.0, 2.0] * 30, "FLAT": [0.1] * 60, "LATE": [NAN] * 60 + [1.0] * 60}
    )
    for labels, expected in (([("A", "x")], "x"), ([], None)):
        predictions_df = predict_sectors(
            history_df, make_df("ticker string, sector string", labels)
        ).predictions
        assert [row.predicted_sector for row in predictions_df.collect()] == [
            expected
        ] * 3


def test_sector_imputation_accuracy_on_market_data(spark, data_dir):
    holdout_df = queries.sector_imputation(spark, str(data_dir / "sf0.1")).where(
        "split = 'test'"
    )
    assert (
        holdout_df.selectExpr("avg(int(known_sector = predicted_sector))").first()[0]
        > 0.9
    )


def log_likelihood(values, omega: float, alpha: float, beta: float) -> float:
    residuals = np.array(values) - np.mean(values)
    variance, total = np.mean(residuals**2), 0.0
    for residual in residuals:
        total -= (math.log(2 * math.pi * variance) + residual**2 / variance) / 2
        variance = omega + alpha * residual**2 + beta * variance
    return total


def assert_valid_fit(fit, values) -> None:
    assert fit.n_returns == len(values)
    assert fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
    assert fit.log_likelihood == pytest.approx(
        log_likelihood(values, *fit[2:5]), abs=1e-6
    )
    for variance_fraction, alpha, beta in ((1, 0, 0), (0.05, 0.05, 0.9)):
        baseline_log_likelihood = log_likelihood(
            values, variance_fraction * np.var(values), alpha, beta
        )
        assert fit.log_likelihood > baseline_log_likelihood - 1e-6


def test_garch_recovers_known_parameters_and_handles_degenerate_series():
    rng = np.random.default_rng(8)
    variance = 2.0
    simulated = []
    for noise in rng.normal(size=5000):
        simulated.append(noise * math.sqrt(variance))
        variance = 0.2 + 0.15 * simulated[-1] ** 2 + 0.75 * variance
    series = {
        "SIMULATED": simulated,
        "ONE_JUMP": [0.0] * 200 + [70.0] + [0.0] * 99,
        "ZIGZAG": [1.0, -1.0] * 130,
        "FADING": [1.0, -1.0] + [0.0] * 300,
    }
    fits = collect_by_key(
        fit_garch(
            make_returns_df(series | {"FLAT": [0.1] * 300, "SHORT": simulated[:249]})
        )
    )
    assert set(fits) == set(series)
    for ticker, values in series.items():
        assert_valid_fit(fits[ticker], values)
    simulated_fit = fits["SIMULATED"]
    assert simulated_fit[2:5] == pytest.approx((0.2, 0.15, 0.75), abs=0.06)
    for perturbation in np.vstack([np.eye(3), -np.eye(3)]) / 1000:
        assert (
            log_likelihood(simulated, *(simulated_fit[2:5] + perturbation))
            < simulated_fit.log_likelihood
        )


def test_garch_fits_are_valid_on_market_data(spark, rough_market):
    sql = f"""
        SELECT ticker, list(return_pct ORDER BY trade_date) AS history FROM {RETURNS}
        GROUP BY ticker HAVING count(*) >= 250 AND count(DISTINCT return_pct) > 1"""
    returns_by_ticker = dict(duckdb_rows(sql, rough_market))
    fits = collect_by_key(queries.garch_per_ticker(spark, rough_market))
    assert set(fits) == set(returns_by_ticker)
    for ticker, values in returns_by_ticker.items():
        assert_valid_fit(fits[ticker], values)


def test_segments_have_low_within_cluster_variance(spark, market):
    result_df = queries.ticker_segments(spark, market)
    features_sql = f"""
        SELECT ticker, avg(return_pct) AS mean_return_pct, stddev_samp(return_pct) AS sd_return_pct,
            avg(ln(close_price * volume)) AS log_turnover
        FROM {RETURNS} WHERE volume > 0 GROUP BY ticker HAVING count(*) >= 60"""
    assert_matches_sql(result_df.drop("segment"), features_sql, market)

    features_pdf = result_df.toPandas().set_index(["ticker", "segment"])
    points = (features_pdf - features_pdf.mean()) / features_pdf.std()
    centroids = points.groupby("segment").mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = (
        (points - points.groupby("segment").transform("mean")) ** 2
    ).sum(axis=1)
    assert set(centroids.index) <= set(range(5))
    assert np.mean(np.isclose(assigned_sq_distances, sq_distances.min(axis=1))) >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("names", ["", "A", "ABC"])
def test_segmentation_handles_fewer_distinct_points_than_clusters(names):
    segments = segment_tickers(
        make_returns_df(dict.fromkeys(names, [1.0] * 60))
    ).collect()
    assert [row.segment for row in segments] == [0] * len(names)


def test_injected_anomalies_are_flagged_with_expected_signal():
    rng, normal_bars = np.random.default_rng(9), []
    for day in range(120):
        open_price, close_price = (50 * np.exp(rng.normal(0, 0.01, size=2))).tolist()
        range_factor = 1 + rng.uniform(0, 0.01)
        high_low = {
            "high_price": max(open_price, close_price) * range_factor,
            "low_price": min(open_price, close_price) / range_factor,
        }
        volume = int(rng.lognormal(10, 0.3))
        normal_bars.append(
            bar(
                "A",
                march(-day),
                close_price,
                open_price=open_price,
                volume=volume,
                **high_low,
            )
        )

    def make_anomaly(day: int, **factors: float) -> dict:
        scaled = {
            column: normal_bars[day][column] * factor
            for column, factor in factors.items()
        }
        return {**normal_bars[day], **scaled, "_loaded_at": RUN_AT}

    anomalies = {
        "level": make_anomaly(
            10, open_price=100, high_price=100, low_price=100, close_price=100
        ),
        "volume": make_anomaly(30, volume=1000),
        "range": make_anomaly(50, high_price=1.5),
        "containment": make_anomaly(70, high_price=0.96, low_price=0.96),
    }
    raw_df = bars(*normal_bars, *anomalies.values(), bar("NEW", march(1), NAN))
    flagged_df = score_bars(raw_df, get_current_profiles(profiles(profile("A")))).where(
        "is_anomaly"
    )
    actual = {
        row.trade_date: row.signal for row in flagged_df.collect() if row.ticker == "A"
    }
    assert actual == {row["trade_date"]: signal for signal, row in anomalies.items()}
    assert flagged_df.count() == len(anomalies) + 1


def test_all_bars_have_bounded_scores_and_anomaly_rate_is_low(spark, market):
    scored_df = queries.bar_anomaly_scores(spark, market)
    total_count, in_range_count, flagged_count = scored_df.selectExpr(
        "count(*)", "count_if(anomaly_score BETWEEN 0 AND 100)", "count_if(is_anomaly)"
    ).first()
    assert total_count == in_range_count == Snapshot(spark, market).prices.count()
    assert 0 < flagged_count < 0.04 * total_count


def test_holdout_metrics_are_written_to_audit_table(spark, market, warehouse):
    result_df = queries.volume_forecast(spark, market, warehouse=warehouse)
    [metrics] = spark.table(f"{warehouse.namespace('audit')}.volume_scores").collect()
    mse = result_df.selectExpr("avg(pow(actual - predicted, 2))").first()[0]
    assert pytest.approx(mse) in list(metrics)


def test_anomaly_scores_report_which_baselines_were_used():
    raw_df = bars(
        *(bar(ticker, march(day)) for ticker in "AB" for day in range(4)),
        bar("C", march(1)),
    )
    profiles_df = get_current_profiles(
        profiles(profile("A"), profile("B"), profile("C", "Shops"))
    )
    scored_df = score_bars(raw_df, profiles_df, min_bars=4, min_sector_size=2)
    actual = {
        (row.ticker, row.norm_basis, row.move_basis) for row in scored_df.collect()
    }
    assert actual == {
        *((ticker, "ticker", "sector") for ticker in "AB"),
        ("C", "market", "absolute"),
    }


@pytest.mark.usefixtures("no_broadcast")
def test_anomaly_scoring_plan_has_single_join(capsys):
    scored_df = score_bars(
        random_bars(6, 40), get_current_profiles(profiles(profile("T0")))
    )
    scored_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert (
        scored_df.where("norm_basis = 'ticker' AND move_basis = 'sector'").count()
        == 5 * 40
    )
