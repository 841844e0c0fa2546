"""Many-to-one joins that handle key skew and avoid oversized broadcasts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.session import get_setting_bytes


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    size: int | None = None,
    spread_by: Sequence[str] | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` with few rows per key; `how` is inner, left, left_semi or left_anti.

    The dimension is broadcast only if its estimated size is within the session's broadcast threshold.
    Otherwise both sides are shuffled, and every join key with more rows than an average partition is
    salted across as many partitions as it fills. The salt is a hash of the `spread_by` columns, so partitioning
    is deterministic across task retries. `spread_by` defaults to `ts` if it is a non-key column of `facts`, and
    otherwise to all columns, which prevents column pruning.

    Estimating the dimension's size runs a job unless `size` is given in bytes, so checkpoint an expensive
    dimension. Detecting hot keys scans `facts`; if that is expensive, pass a cheaper DataFrame with the same
    hot keys as `skewed_like`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(
        facts.sparkSession, size_in_bytes(dimension) if size is None else size
    ):
        return facts.join(F.broadcast(dimension), keys, how)

    num_salts = _salts_per_key(facts if skewed_like is None else skewed_like, keys)
    spread_by = spread_by or (
        ["ts"] if "ts" in set(facts.columns) - set(keys) else facts.columns
    )
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
    )
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def filter_to_batch_range(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Keep stored rows whose `column` is null or within the batch's min/max range, ahead of a join.

    The bounds are pushed down to the Parquet scan, which skips most of a table appended roughly in `column` order.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return stored.filter(F.isnull(column) | F.col(column).between(min_value, max_value))


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of `df`, erring on the high side."""
    row_bytes = F.octet_length(F.struct(*df.columns).cast("string")) + 8 * (
        len(df.columns) + 1
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether `size` bytes is within the session's broadcast threshold."""
    return size <= get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _salts_per_key(facts: DataFrame, keys: list[str]) -> Column:
    """Return the number of salt buckets per join key. There are always fewer hot keys than shuffle partitions."""
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    key_counts = facts.groupBy(key_hash.alias("digest")).count()
    with_total = key_counts.rollup("digest").agg(F.sum("count").alias("count"))
    top_counts = dict(with_total.orderBy(F.desc("count")).take(num_partitions + 1))
    total_rows = top_counts.pop(None, 0)
    salt_counts = {
        key: math.ceil(count * num_partitions / total_rows)
        for key, count in top_counts.items()
    }
    entries = [
        F.lit(item)
        for key, num_salts in salt_counts.items()
        if num_salts > 1
        for item in (key, num_salts)
    ]
    return (
        F.coalesce(F.try_element_at(F.create_map(*entries), key_hash), F.lit(1))
        if entries
        else F.lit(1)
    )
