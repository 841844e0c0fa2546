"""Shuffle partition sizing that keeps task size stable as a table grows.

Spark sizes tasks by compressed shuffle bytes and caps their number at `spark.sql.shuffle.partitions`. A candle
compresses to a few bytes but takes about a hundred in every downstream sort and aggregation, so such a task
holds several copies of millions of rows. These helpers size tasks by row count instead.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from wickline.session import get_setting_bytes

_SORTED_ROW_BYTES = 128


def rows_per_task(spark: SparkSession) -> float:
    """Return the number of sorted rows that fit in the session's advisory partition size."""
    return (
        get_setting_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        / _SORTED_ROW_BYTES
    )


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks to use for sorting `row_count` rows, or None if one is enough."""
    required_tasks = row_count / rows_per_task(spark)
    return (
        max(math.ceil(required_tasks), spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def repartition_by_size(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys`, sizing partitions from the estimated `row_count`. Small inputs use Spark's own sizing."""
    num_partitions = task_count(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
