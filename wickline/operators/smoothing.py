"""Linear recurrences, where each row's result depends on the previous row's result."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wickline.functions.calendar import time_slice


def linear_recurrence(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    terms: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Add one column per `name: (decay, offset)`, computed as `decay * previous + offset` within each group.

    The first row of a group is just `offset`. Spark partitions and sorts the rows, which are then streamed
    in Arrow batches, so a group never has to fit in memory.
    """
    is_first_row = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(order_col)) == 1
    )
    coefficients = {}
    for name, (decay, offset) in terms.items():
        coefficients[f"_keep_{name}"] = F.when(is_first_row, 0.0).otherwise(decay)
        coefficients[f"_add_{name}"] = offset.cast("double")
    output_cols, input_cols = list(terms), df.columns

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = dict.fromkeys(output_cols, 0.0)
        for batch in batches:
            result = batch.select(input_cols)
            for name in output_cols:
                values = _scan(
                    batch[f"_keep_{name}"].to_numpy(),
                    batch[f"_add_{name}"].to_numpy(),
                    previous[name],
                )
                previous[name] = values[-1]
                result = result.append_column(name, pa.array(values))
            yield result

    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    return (
        df.withColumns(coefficients)
        .sortWithinPartitions(*group_cols, order_col)
        .mapInArrow(solve_batches, schema)
    )


def _scan(decay: np.ndarray, offset: np.ndarray, previous: float) -> np.ndarray:
    """Solve the recurrence with a prefix scan; each step doubles the number of rows accumulated into a result."""
    decay, values = decay.copy(), offset.copy()
    values[0] += decay[0] * previous
    step = 1
    while decay[step:].any():
        values[step:] += decay[step:] * values[:-step]
        decay[step:] = decay[step:] * decay[:-step]
        step *= 2
    return values


def with_exponential_averages(
    df: DataFrame, value_col: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Add exponential moving averages (EMAs) of `value_col` per `symbol`, ordered by `ts`.

    `alphas` maps each output column to its smoothing factor, the weight of the latest value. Each EMA is seeded
    with the symbol's first value. A whole time slice updates an EMA as one linear step, so the recurrence is first
    solved across slices to get each slice's initial EMA, and then within all slices in parallel.
    """
    slice_key = ["symbol", "_slice"]
    value = F.col(value_col).cast("double")
    sliced = df.withColumn("_slice", time_slice("ts")).repartition(*slice_key)
    slice_window = Window.partitionBy(*slice_key)

    ranked = sliced.withColumn(
        "_age", F.row_number().over(slice_window.orderBy(F.desc("ts"))) - 1
    )
    slice_stats = ranked.groupBy(*slice_key).agg(
        F.count("*").alias("_rows"),
        F.min_by(value, "ts").alias("_first"),
        *(
            F.sum(a * F.pow(F.lit(1 - a), "_age") * value).alias(f"_gain_{name}")
            for name, a in alphas.items()
        ),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("_slice")
    slice_terms = {
        f"_entering_{name}": (
            F.pow(F.lit(1 - alpha), F.lag("_rows").over(symbol_window)),
            F.coalesce(F.lag(f"_gain_{name}").over(symbol_window), "_first"),
        )
        for name, alpha in alphas.items()
    }
    initial_emas = linear_recurrence(
        slice_stats, ["symbol"], "_slice", slice_terms
    ).select(*slice_key, *slice_terms)

    is_first_in_slice = F.row_number().over(slice_window.orderBy("ts")) == 1
    terms = {}
    for name, alpha in alphas.items():
        initial_ema = F.col(f"_entering_{name}")
        first_row_ema = initial_ema + alpha * (value - initial_ema)
        terms[name] = F.lit(1 - alpha), F.when(
            is_first_in_slice, first_row_ema
        ).otherwise(alpha * value)
    # Every row has a matching slice. A left join avoids a null filter on one side, so both sides reuse one shuffle.
    joined = sliced.join(initial_emas.hint("merge"), slice_key, "left")
    return linear_recurrence(joined, slice_key, "ts", terms).select(
        *df.columns, *alphas
    )
