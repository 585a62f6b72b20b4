"""GARCH(1,1) with variance targeting, fitted to each series by maximum likelihood."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.matrices import chunks
from barforge.operators.series import (
    compute_clipped_log_returns,
    has_enough_returns,
    collect_series,
)

MAX_PERSISTENCE = 0.999
GRID_STEP = 0.05
REFINEMENTS = 4
# Number of series per vectorized fit, chosen so that the working arrays stay in the CPU cache.
_SERIES_PER_CHUNK = 128

_FIT_SCHEMA = """
    symbol string, observations bigint, long_variance double, alpha double, beta double,
    log_likelihood double, next_volatility double"""


def fit_garch_models(bars_df: DataFrame, min_returns: int = 250) -> DataFrame:
    """Return the fitted parameters, log-likelihood and next-bar volatility for each symbol.

    A symbol needs at least ``min_returns`` returns, not all zero. A full grid search avoids local optima, and
    successively finer grids then refine the best candidate.
    """
    series_df = collect_series(
        compute_clipped_log_returns(bars_df), "day_return"
    ).filter(has_enough_returns(min_returns))
    return (
        series_df.drop("days")
        .sortWithinPartitions(F.size("values").desc())
        .mapInArrow(_fit_batches, _FIT_SCHEMA)
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_fit_chunk, chunks(batches, _SERIES_PER_CHUNK))


def _fit_chunk(series: pa.RecordBatch) -> pa.RecordBatch:
    """Fit a chunk of series, which must be sorted by descending length."""
    lengths = series["values"].value_lengths().to_numpy().astype(np.int64)
    squared_returns = np.zeros((len(lengths), lengths[0]))
    squared_returns[np.arange(lengths[0]) < lengths[:, None]] = (
        series["values"].flatten().to_numpy() ** 2
    )

    alpha, beta = _build_parameter_grid(np.arange(0, 1, GRID_STEP))
    is_feasible = alpha + beta <= MAX_PERSISTENCE
    best_fit = _select_best_parameters(
        squared_returns,
        lengths,
        *(np.tile(values[is_feasible], (len(lengths), 1)) for values in (alpha, beta))
    )
    for refinement in range(1, REFINEMENTS + 1):
        alpha_shift, beta_shift = _build_parameter_grid(
            np.arange(-2, 3) * GRID_STEP / 2**refinement
        )
        alpha = np.maximum(best_fit["alpha"][:, None] + alpha_shift, 0)
        beta = np.maximum(best_fit["beta"][:, None] + beta_shift, 0)
        is_feasible = alpha + beta <= MAX_PERSISTENCE
        best_fit = _select_best_parameters(
            squared_returns, lengths, alpha * is_feasible, beta * is_feasible
        )
    return pa.record_batch(
        {
            "symbol": series["symbol"],
            "observations": lengths,
            "long_variance": squared_returns.sum(axis=1) / lengths,
            **best_fit,
        }
    )


def _build_parameter_grid(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(steps, len(steps)), np.tile(steps, len(steps))


def _select_best_parameters(
    squared_returns: np.ndarray,
    lengths: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> dict[str, np.ndarray]:
    """For each series (row), return the maximum-likelihood candidate (column) with its log-likelihood and forecast."""
    long_variance = (squared_returns.sum(axis=1) / lengths)[:, None]
    omega = long_variance * (1 - alpha - beta)
    variance = np.broadcast_to(long_variance, alpha.shape).copy()
    deviance = np.zeros(alpha.shape)
    for step in range(squared_returns.shape[1]):
        active = slice(np.count_nonzero(lengths > step))
        squared_return = squared_returns[active, step, None]
        deviance[active] += np.log(variance[active]) + squared_return / variance[active]
        variance[active] = (
            omega[active]
            + alpha[active] * squared_return
            + beta[active] * variance[active]
        )
    best_index = np.arange(len(lengths)), deviance.argmin(axis=1)
    return {
        "alpha": alpha[best_index],
        "beta": beta[best_index],
        "log_likelihood": -deviance[best_index] / 2,
        "next_volatility": np.sqrt(variance[best_index]),
    }
