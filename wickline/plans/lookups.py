"""Batch lookups of candles by symbol and time range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.calendar import (
    DAY_SECONDS,
    MAX_EPOCH_SECONDS,
    SLICE_DAYS,
    time_slice,
)
from wickline.operators.footprint import Footprint
from wickline.operators.joins import lookup_join
from wickline.schemas import CANDLE_VALUES
from wickline.scratch import materialize
from wickline.warehouse.table import Table

_REQUEST_KEY = ["symbol", "from_epoch", "to_epoch"]
_SLICE_SECONDS = SLICE_DAYS * DAY_SECONDS


def get_candles_in_ranges(candles: Table, requests: DataFrame) -> DataFrame:
    """Return the candles for each distinct (symbol, from_epoch, to_epoch), or one null-padded row if none match.

    Bounds are inclusive and may be in either order. Each request is exploded into the table's time slices that it
    overlaps, which turns the range join into an equi-join and shuffles only those slices of its symbol.
    """
    requests = materialize(requests.select(*_REQUEST_KEY).distinct())
    range_start = F.least("from_epoch", "to_epoch")
    range_end = F.greatest("from_epoch", "to_epoch")
    slice_bounds = F.floor(range_start / _SLICE_SECONDS), F.floor(
        range_end / _SLICE_SECONDS
    )
    covered_slices = F.filter(
        F.lit(candles.slices()).cast("array<int>"), lambda x: x.between(*slice_bounds)
    )
    request_slices = requests.withColumn("slice", F.explode(covered_slices))

    slice_start = F.greatest(
        F.col("slice").cast("long") * _SLICE_SECONDS, F.lit(-MAX_EPOCH_SECONDS)
    )
    stored = candles.read(
        within=Footprint.of(
            request_slices.withColumn("ts", F.timestamp_seconds(slice_start))
        )
    )
    candidates = lookup_join(
        stored.withColumn("slice", time_slice("ts")),
        request_slices,
        ["symbol", "slice"],
    )
    is_in_range = F.unix_seconds("ts").between(range_start, range_end)
    matches = materialize(
        candidates.filter(is_in_range).select(
            *_REQUEST_KEY, "ts", *CANDLE_VALUES, "modified"
        )
    )
    unmatched = requests.join(
        matches.select(*_REQUEST_KEY).distinct(), _REQUEST_KEY, "left_anti"
    )
    return matches.unionByName(unmatched, allowMissingColumns=True)
