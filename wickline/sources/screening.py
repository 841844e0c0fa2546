"""Validation checks and reject reasons for input rows.

Validated rows have a `reason` column, which is null as long as the row has passed every check. A row keeps
its first reject reason, so earlier checks take precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import lookup_join

FAILED = "failed"
MALFORMED = "malformed"
RAGGED = "ragged"
SYMBOL_MISSING = "symbol_missing"
TIME_MISSING = "time_missing"
TIME_OUT_OF_RANGE = "time_out_of_range"
UNLISTED = "unlisted"
SUPERSEDED = "superseded"

# Marks a response that was quarantined as unlisted and has since been staged.
RELEASED = "released"

HTTP_OK = 200
HTTP_THROTTLED = 429


def is_http_ok() -> Column:
    return F.col("http_status").eqNullSafe(HTTP_OK)


def response_reject_reason() -> Column:
    """Build a chainable CASE expression that rejects failed or malformed responses. Requires a parsed `document`."""
    return F.when(~is_http_ok(), FAILED).when(F.col("document").isNull(), MALFORMED)


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNotNull())


def reject_unlisted(
    df: DataFrame, listed_keys: DataFrame, *, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Reject rows with no match in `listed_keys`, joining on all of its columns. `listed_keys` must be distinct."""
    lookup = listed_keys.withColumn("_listed", F.lit(True))
    flagged = lookup_join(
        df, lookup, listed_keys.columns, "left", skewed_like=skewed_like
    )
    return _reject(flagged, F.col("_listed").isNull(), UNLISTED).drop("_listed")


def reject_superseded(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Among accepted rows with the same key, reject all but the one with the highest `source_id`.

    The latest rows are joined back on id rather than on `key_columns`, which avoids skew from hot keys.
    """
    latest_ids = (
        filter_accepted(df)
        .groupBy(*key_columns)
        .agg(F.max("source_id").alias("source_id"))
    )
    flagged = df.join(
        latest_ids.select("source_id", F.lit(True).alias("_wins")), "source_id", "left"
    )
    return _reject(flagged, F.col("_wins").isNull(), SUPERSEDED).drop("_wins")


def _reject(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))
