"""A GARCH(1,1) volatility model per ticker, fitted by maximum likelihood (Bollerslev, 1986).

Spark distributes complete ticker histories across tasks. Within a task, the variance recursion is
vectorised over arrays of shape (days, tickers), so Python loops over days rather than rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from quotemill.operators.timeseries import collect_ticker_series

MIN_DAYS = 250

# Initial (omega, alpha, beta) for unit-variance residuals. The likelihood often has both a
# high-persistence and a low-persistence local maximum, so the optimiser starts near each.
_INITIAL_PARAMS = ((0.05, 0.05, 0.9), (0.5, 0.25, 0.25))
_CONSTANT_VARIANCE = (1.0, 0.0, 0.0)

_TOLERANCE = 1e-5
_MAX_LOGIT = 25.0
_TICKERS_PER_BATCH = 256


def _linear_recurrence(
    inputs: np.ndarray, beta: np.ndarray, first: float
) -> np.ndarray:
    """Compute `y[t] = inputs[t - 1] + beta * y[t - 1]`, with `y[0] = first`."""
    series = np.empty_like(inputs)
    series[0] = first
    for day in range(1, len(series)):
        series[day] = inputs[day - 1] + beta * series[day - 1]
    return series


def _log_likelihood(
    params: np.ndarray, sq_residuals: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ticker's log likelihood and daily conditional variances."""
    omega, alpha, beta = params
    variances = _linear_recurrence(omega + alpha * sq_residuals, beta, first=1.0)
    log_densities = -0.5 * (np.log(2 * np.pi * variances) + sq_residuals / variances)
    return (log_densities * observed).sum(axis=0), variances


def _constrain_params(raw_params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to positive omega, alpha and beta with `alpha + beta < 1`."""
    omega, alpha, beta = np.exp(raw_params)
    return np.stack([omega, alpha / (1 + alpha + beta), beta / (1 + alpha + beta)])


def _fisher_scoring_step(
    raw_params: np.ndarray,
    sq_residuals: np.ndarray,
    observed: np.ndarray,
    variances: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Compute a damped Fisher-scoring step in the unconstrained parameters."""
    omega, alpha, beta = _constrain_params(raw_params)
    lag_terms = alpha * sq_residuals + beta * variances
    direct_grads = [
        np.broadcast_to(omega, sq_residuals.shape),
        alpha * (sq_residuals - lag_terms),
        beta * (variances - lag_terms),
    ]
    log_var_grads = (
        _linear_recurrence(np.stack(direct_grads, axis=1), beta, first=0.0)
        * (observed / variances)[:, None]
    )
    gradient = 0.5 * np.einsum(
        "dpt,dt->tp", log_var_grads, sq_residuals / variances - 1
    )
    fisher_info = 0.5 * np.einsum("dpt,dqt->tpq", log_var_grads, log_var_grads)
    fisher_info += damping[:, None, None] * np.eye(3)
    return np.linalg.solve(fisher_info, gradient[..., None])[..., 0].T


def _maximise_likelihood(
    start: np.ndarray, sq_residuals: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Optimise each ticker's parameters from `start` until the log likelihood converges.

    The loop terminates because the likelihood is bounded and each rejected step shrinks the next.
    """
    raw_params = np.log(np.vstack([start[0], start[1:] / (1 - start[1:].sum(axis=0))]))
    best_loglik, variances = _log_likelihood(
        _constrain_params(raw_params), sq_residuals, observed
    )
    damping = np.ones(len(best_loglik))
    active = np.arange(len(best_loglik))
    while len(active):
        data = sq_residuals[:, active], observed[:, active]
        step = _fisher_scoring_step(
            raw_params[:, active], *data, variances[:, active], damping[active]
        )
        trial_params = np.clip(raw_params[:, active] + step, -_MAX_LOGIT, _MAX_LOGIT)
        trial_loglik, trial_variances = _log_likelihood(
            _constrain_params(trial_params), *data
        )
        gain = trial_loglik - best_loglik[active]
        accepted = gain > 0
        improved = active[accepted]
        raw_params[:, improved], best_loglik[improved] = (
            trial_params[:, accepted],
            trial_loglik[accepted],
        )
        variances[:, improved] = trial_variances[:, accepted]
        damping[active] = np.maximum(
            damping[active] * np.where(accepted, 0.3, 8.0), 1e-6
        )
        active = active[np.abs(gain) > _TOLERANCE]
    return _constrain_params(raw_params)


def _fit_batch(series: pd.Series) -> pd.DataFrame:
    lengths = series.map(len).to_numpy()
    observed = np.arange(lengths.max())[:, None] < lengths
    sq_residuals = np.zeros(observed.shape)
    sq_residuals.T[observed.T] = np.concatenate(
        [(values - values.mean()) ** 2 for values in series]
    )
    scale = sq_residuals.sum(axis=0) / lengths
    sq_residuals /= scale

    n_tickers = len(series)
    initial_params = np.repeat(np.transpose(_INITIAL_PARAMS), n_tickers, axis=1)
    fitted_params = _maximise_likelihood(
        initial_params,
        np.tile(sq_residuals, len(_INITIAL_PARAMS)),
        np.tile(observed, len(_INITIAL_PARAMS)),
    )
    constant_var_params = np.repeat(
        np.transpose([_CONSTANT_VARIANCE]), n_tickers, axis=1
    )
    candidates = np.stack(
        [constant_var_params, *np.split(fitted_params, len(_INITIAL_PARAMS), axis=1)]
    )
    logliks = np.stack(
        [_log_likelihood(params, sq_residuals, observed)[0] for params in candidates]
    )
    omega, alpha, beta = candidates[logliks.argmax(axis=0), :, np.arange(n_tickers)].T
    log_likelihood = logliks.max(axis=0) - 0.5 * lengths * np.log(scale)
    return pd.DataFrame(
        {
            "omega": omega * scale,
            "alpha": alpha,
            "beta": beta,
            "log_likelihood": log_likelihood,
        }
    )


def fit_garch(returns: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return fitted GARCH parameters and log likelihood per ticker, skipping constant series."""

    @pandas_udf("omega double, alpha double, beta double, log_likelihood double")
    def fit(series: pd.Series) -> pd.DataFrame:
        batches = series.groupby(np.arange(len(series)) // _TICKERS_PER_BATCH)
        return pd.concat([_fit_batch(batch) for _, batch in batches], ignore_index=True)

    return (
        collect_ticker_series(returns, "return_pct", min_days)
        .where("array_min(`values`) < array_max(`values`)")
        .withColumn("model", fit("values"))
        .selectExpr("ticker", "bigint(size(`values`)) AS n_returns", "model.*")
    )
