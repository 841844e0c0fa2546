"""Exact ranks and medians within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.joins import lookup_join
from wickline.scratch import checkpoint

_SKETCH_ACCURACY = 10_000


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, and `group_size`.

    The rows are range-partitioned and sorted, so a large group spans many partitions. Each partition
    numbers its own rows, and a table with one row per group and partition supplies the offsets.
    `order_cols` must define a total order, and `group_cols` must not contain nulls.
    """
    numbered = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered.groupBy(*group_cols, "_part").agg(
        F.max("_serial").alias("_last"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = partition_stats.select(
        *group_cols,
        "_part",
        (F.sum("_rows").over(group_window.orderBy("_part")) - F.col("_last")).alias(
            "_offset"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    row_number = (F.col("_serial") + F.col("_offset")).alias("place")
    return numbered.join(offsets, [*group_cols, "_part"]).select(
        *df.columns, row_number, "group_size"
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count (`group_size`) and exact `median` of each group's non-null values. Scans `df` twice.

    A quantile sketch gives lower and upper bounds on each median. Values outside the bounds only need to be
    counted, so they collapse into two rows, and the exact median is selected from the few values in between.
    """
    df = df.select(*group_cols, F.col(value_col).cast("double").alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    margin = 3 / _SKETCH_ACCURACY
    bounds_df = df.groupBy(*group_cols).agg(
        F.percentile_approx(
            "_value", [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        ).alias("_bracket")
    )
    value, bounds = F.col("_value"), F.col("_bracket")
    collapsed = (
        F.when(value < bounds[0], float("-inf"))
        .when(value > bounds[1], float("inf"))
        .otherwise(value)
    )
    counts = (
        lookup_join(df, checkpoint(bounds_df), group_cols)
        .groupBy(*group_cols, collapsed.alias("_value"))
        .count()
    )

    group_window = Window.partitionBy(*group_cols)
    cumulative = counts.withColumns(
        {
            "_reached": F.sum("count").over(group_window.orderBy("_value")),
            "group_size": F.sum("count").over(group_window),
        }
    )
    lower = F.min(F.when(2 * F.col("_reached") >= F.col("group_size"), value))
    upper = F.min(F.when(2 * F.col("_reached") > F.col("group_size"), value))
    return cumulative.groupBy(*group_cols, "group_size").agg(
        ((lower + upper) / 2).alias("median")
    )
