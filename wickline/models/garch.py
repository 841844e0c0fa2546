"""Per-symbol GARCH(1,1) volatility model with variance targeting (long-run variance fixed at the sample variance)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.models.series import filter_informative_series, build_return_series
from wickline.schemas import DOUBLE, INT, TEXT, struct

MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.05
_REFINEMENTS = 5
_SYMBOLS_PER_BATCH = 128
_FIT_SCHEMA = struct(
    symbol=TEXT,
    days=INT,
    long_variance=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_variance=DOUBLE,
)


def fit_garch(candles: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit `alpha` and `beta` to each symbol's clipped log returns, and forecast the next day's variance.

    The likelihood can have several local maxima, so a grid search over feasible pairs finds the best region and a
    pattern search with a decreasing step refines it. Each task is vectorised over symbols and candidates.
    """
    return (
        filter_informative_series(build_return_series(candles), min_returns)
        .select("symbol", "returns")
        .mapInArrow(_fit_batches, _FIT_SCHEMA)
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SYMBOLS_PER_BATCH):
            yield _fit(batch.slice(start, _SYMBOLS_PER_BATCH))


def _fit(batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.take(np.argsort(-batch["returns"].value_lengths().to_numpy()))
    lengths = batch["returns"].value_lengths().to_numpy()
    squared_returns = np.zeros((len(lengths), lengths[0]))
    squared_returns[np.arange(lengths[0]) < lengths[:, None]] = (
        batch["returns"].flatten().to_numpy() ** 2
    )
    long_variance = squared_returns.sum(axis=1) / lengths

    def select_best_fit(alpha: np.ndarray, beta: np.ndarray) -> list[np.ndarray]:
        likelihood, forecast = _evaluate_likelihood(
            squared_returns, lengths, long_variance, alpha, beta
        )
        best_index = likelihood.argmax(axis=1, keepdims=True)
        return [
            np.take_along_axis(values, best_index, axis=1)
            for values in (alpha, beta, likelihood, forecast)
        ]

    grid = np.mgrid[0:1:_GRID_STEP, 0:1:_GRID_STEP].reshape(2, -1)
    best = select_best_fit(
        *(
            np.tile(axis, (len(lengths), 1))
            for axis in grid[:, grid.sum(axis=0) <= MAX_PERSISTENCE]
        )
    )
    for refinement in range(1, _REFINEMENTS + 1):
        offsets = np.mgrid[-1:2, -1:2].reshape(2, -1) * _GRID_STEP / 2**refinement
        alpha = np.clip(best[0] + offsets[0], 0, MAX_PERSISTENCE)
        best = select_best_fit(
            alpha,
            np.clip(best[1] + offsets[1], 0, np.nextafter(MAX_PERSISTENCE - alpha, 0)),
        )
    fitted = dict(
        zip(
            ("alpha", "beta", "log_likelihood", "next_variance"),
            map(np.ravel, best),
            strict=True,
        )
    )
    return pa.record_batch(
        {
            "symbol": batch["symbol"],
            "days": lengths,
            "long_variance": long_variance,
            **fitted,
        }
    )


def _evaluate_likelihood(
    squared_returns: np.ndarray,
    lengths: np.ndarray,
    long_variance: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood and final variance per symbol (row) and candidate (column).

    The series must be sorted by descending length.
    """
    variance = np.broadcast_to(long_variance[:, None], alpha.shape).copy()
    omega = variance * (1 - alpha - beta)
    loss = np.zeros_like(variance)
    for day in range(lengths[0]):
        active = slice(np.count_nonzero(lengths > day))
        squared_return = squared_returns[active, day, None]
        loss[active] += np.log(variance[active]) + squared_return / variance[active]
        variance[active] = (
            omega[active]
            + alpha[active] * squared_return
            + beta[active] * variance[active]
        )
    return -loss / 2, variance
