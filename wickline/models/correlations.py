"""The covariance and correlation matrix of the most traded symbols."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.values import as_double
from wickline.models.series import build_calendar, build_return_series, to_matrix

_SYMBOLS_PER_TILE = 128
_PAIR_SCHEMA = (
    "symbol_a string, symbol_b string, days int, covariance double, correlation double"
)

# A variance this small relative to the sum of squares is treated as floating-point error.
_VARIANCE_EPSILON = 1e-13


def compute_liquid_correlations(
    candles: DataFrame, max_symbols: int = 500, min_days: int = 60
) -> DataFrame:
    """Compute the covariance and correlation of daily log returns for the top `max_symbols` symbols by turnover.

    Each pair is computed over its overlapping dates. The matrix size is independent of the data volume. The matrix
    is split into tiles, each computed with a few matrix products, which avoids generating a row per pair and day.
    """
    traded = candles.where((F.col("close") > 0) & (F.col("volume") > 0))
    turnover = traded.groupBy("symbol").agg(
        F.sum(as_double("close") * as_double("volume")).alias("turnover")
    )
    liquid_symbols = turnover.orderBy(F.desc("turnover"), "symbol").limit(max_symbols)
    series = build_return_series(
        candles.join(F.broadcast(liquid_symbols), "symbol", "left_semi"), clip=None
    )

    num_bands = math.ceil(max_symbols / _SYMBOLS_PER_TILE)
    banded = series.withColumn("band", F.pmod(F.hash("symbol"), num_bands))
    replicated = banded.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    )
    tiles = replicated.withColumns(
        {
            "row_band": F.least("band", "partner"),
            "column_band": F.greatest("band", "partner"),
        }
    )

    def compute_tile_stats(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(tile["band"].to_numpy() == band.as_py()) for band in key
        )
        calendar = build_calendar(tile)
        days, covariance, correlation = _compute_pairwise_stats(
            to_matrix(left, calendar, np.nan), to_matrix(right, calendar, np.nan)
        )
        has_min_days = days >= min_days
        a, b = np.nonzero(
            np.triu(has_min_days, 1) if key[0] == key[1] else has_min_days
        )
        return pa.table(
            {
                "symbol_a": left["symbol"].take(a),
                "symbol_b": right["symbol"].take(b),
                "days": days[a, b].astype(np.int32),
                "covariance": covariance[a, b],
                "correlation": pa.array(correlation[a, b], from_pandas=True),
            }
        )

    pairs = tiles.groupBy("row_band", "column_band").applyInArrow(
        compute_tile_stats, _PAIR_SCHEMA
    )
    symbol_cols = ("symbol_a", "symbol_b")
    return pairs.withColumns(
        {"symbol_a": F.least(*symbol_cols), "symbol_b": F.greatest(*symbol_cols)}
    )


def _compute_pairwise_stats(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return overlapping day count, covariance and correlation per (left, right) row pair; NaN marks a missing day."""
    has_x, has_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    # Centre the data first to avoid catastrophic cancellation in the differences of sums below.
    x, y = (
        np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / days
        has_variance = (sum_sq_dev_x > _VARIANCE_EPSILON * sum_sq_x) & (
            sum_sq_dev_y > _VARIANCE_EPSILON * sum_sq_y
        )
        co_moment = np.where(has_variance, x @ y.T - sum_x * sum_y / days, 0.0)
        correlation = np.where(
            has_variance,
            np.clip(co_moment / np.sqrt(sum_sq_dev_x * sum_sq_dev_y), -1, 1),
            np.nan,
        )
        return days, co_moment / (days - 1), correlation
