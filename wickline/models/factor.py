"""Leading market factor: the daily factor that explains the most return variation across symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.series import build_return_series, to_matrix
from wickline.schemas import DOUBLE, INT, LONG, struct
from wickline.scratch import checkpoint
from wickline.session import create_local_dataframe

_BLOCK_SIZE = 24
_TOLERANCE = 1e-4
_FACTOR_SCHEMA = struct(day=INT, symbols=LONG, factor=DOUBLE, explained_share=DOUBLE)


def compute_leading_factor(candles: DataFrame) -> DataFrame:
    """Compute the leading right singular vector of the symbols-by-dates matrix of clipped log returns.

    The vector has unit norm and its largest-magnitude entry is positive. `explained_share` is the fraction of
    the sum of squared returns that it explains. Both are null if all returns are zero.
    """
    series = checkpoint(build_return_series(candles).drop("symbol"))
    entries = series.select(F.inline(F.arrays_zip("days", "returns"))).toDF(
        "day", "value"
    )
    sum_squares = F.sum(F.col("value") * F.col("value"))
    daily_stats = sorted(
        entries.groupBy("day")
        .agg(F.count("*").alias("symbols"), sum_squares.alias("squares"))
        .collect()
    )

    factor, explained_share = [None] * len(daily_stats), None
    if total_squares := sum(row["squares"] for row in daily_stats):
        eigenvalue, eigenvector = _top_eigenpair(
            series, np.array([row["day"] for row in daily_stats])
        )
        max_index = np.flatnonzero(
            np.isclose(
                np.abs(eigenvector), np.abs(eigenvector).max(), rtol=1e-12, atol=0
            )
        )[0]
        factor, explained_share = (
            eigenvector * np.sign(eigenvector[max_index])
        ).tolist(), eigenvalue / total_squares
    rows = [
        (row["day"], row["symbols"], entry, explained_share)
        for row, entry in zip(daily_stats, factor, strict=True)
    ]
    return create_local_dataframe(
        candles.sparkSession, rows, _FACTOR_SCHEMA
    ).withColumn("day", F.date_from_unix_date("day"))


def _top_eigenpair(series: DataFrame, calendar: np.ndarray) -> tuple[float, np.ndarray]:
    """Find the top eigenpair of X'X by block Lanczos iteration, without forming X'X or collecting X.

    Each iteration multiplies one tall-and-skinny block with a row per calendar day. Iteration stops when the
    residual divided by the eigengap, which bounds the eigenvector's error, is below the tolerance.
    """
    block = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(calendar), _BLOCK_SIZE))
    ).Q
    basis = products = np.empty((len(calendar), 0))
    while True:
        product = _gram_product(series, calendar, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        refined = products @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            refined - eigenvalues[-1] * (basis @ eigenvectors[:, -1])
        )
        eigengap = eigenvalues[-1] - eigenvalues[:-1].max(initial=0)
        if residual <= max(
            _TOLERANCE * eigengap, 1e-12 * eigenvalues[-1]
        ) or basis.shape[1] == len(calendar):
            return float(eigenvalues[-1]), refined / np.linalg.norm(refined)
        block = np.linalg.qr(np.hstack([basis, product])).Q[:, basis.shape[1] :]


def _gram_product(
    series: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute X'(X block) as the element-wise sum of per-partition partial products."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(block)
        for batch in batches:
            returns = to_matrix(batch, calendar)
            product += returns.T @ (returns @ block)
        cells = np.flatnonzero(product)
        yield pa.record_batch({"cell": cells, "value": product.ravel()[cells]})

    partial_products = series.select("days", "returns").mapInArrow(
        multiply_partition, "cell long, value double"
    )
    sums = partial_products.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(block.size)
    result[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result.reshape(block.shape)
