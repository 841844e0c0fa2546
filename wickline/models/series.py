"""Daily returns collected into one row per symbol, for models that need a whole series at a time.

A series has at most one element per date, so row size is bounded by the date range, even for heavily traded symbols.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.analytics.daily import log_returns

# Larger daily log returns are mostly splits and bad prices, and would dominate any fit.
MAX_ABS_RETURN = 0.2


def build_return_series(
    candles: DataFrame, clip: float | None = MAX_ABS_RETURN
) -> DataFrame:
    """Return (symbol, days, returns) with parallel arrays in date order; days are counted from 1970-01-01."""
    value = (
        F.col("log_return")
        if clip is None
        else F.greatest(F.least("log_return", F.lit(clip)), F.lit(-clip))
    )
    point = F.struct(F.unix_date("day").alias("days"), value.alias("returns"))
    series = (
        log_returns(candles)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
    return series.select("symbol", "points.days", "points.returns")


def filter_informative_series(series: DataFrame, min_returns: int) -> DataFrame:
    """Keep series that have at least `min_returns` returns and are not all zero."""
    has_nonzero_return = (F.array_max("returns") != 0) | (F.array_min("returns") != 0)
    return series.filter((F.size("returns") >= min_returns) & has_nonzero_return)


def build_calendar(series: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the distinct days across all series in ascending order."""
    return np.sort(pc.unique(pc.list_flatten(series["days"])).to_numpy())


def to_matrix(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Build a dense series-by-days matrix of returns. `calendar` must contain every day in `series`."""
    matrix = np.full((series.num_rows, len(calendar)), fill_value)
    row_indices = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"]).to_numpy()
    )
    col_indices = np.searchsorted(calendar, pc.list_flatten(series["days"]).to_numpy())
    matrix[row_indices, col_indices] = pc.list_flatten(series["returns"]).to_numpy()
    return matrix
