"""Parsing and validation of the two candle sources: responses with parallel arrays, and a feed of typed updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.calendar import MAX_EPOCH_SECONDS
from wickline.functions.strict_json import with_parsed_json
from wickline.schemas import CANDLE_ARRAYS, CANDLE_PAYLOAD, CANDLE_VALUES
from wickline.sources import screening


def array_length(array: Column) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array), F.lit(0))


def first_length_mismatch(arrays: Column) -> Column:
    """Return (field, field_length, t_length) for the first array whose length differs from that of `t`.

    The result is null if all lengths match, or if `t` is empty, which just means the payload has no candles.
    """
    t_length = array_length(arrays["t"])
    mismatch = F.when(t_length == 0, None)
    for field, key in CANDLE_ARRAYS.items():
        field_length = array_length(arrays[key])
        details = F.struct(
            F.lit(field).alias("field"),
            field_length.alias("field_length"),
            t_length.alias("t_length"),
        )
        mismatch = mismatch.when(field_length != t_length, details)
    return mismatch


def decode_responses(raw_candles: DataFrame) -> DataFrame:
    """Add the parsed `document` and reject `reason` row by row, and rename `response_id` to `source_id`.

    Payloads with ragged arrays or out-of-range timestamps parse successfully but cannot be exploded into candles.
    """
    timestamps = F.col("document.t")
    is_out_of_range = (F.array_max(timestamps) > MAX_EPOCH_SECONDS) | (
        F.array_min(timestamps) < -MAX_EPOCH_SECONDS
    )
    is_ragged = first_length_mismatch(F.col("document")).isNotNull()
    reason = (
        screening.response_reject_reason()
        .when(is_ragged, screening.RAGGED)
        .when(is_out_of_range, screening.TIME_OUT_OF_RANGE)
    )
    responses = with_parsed_json(
        raw_candles.withColumnRenamed("response_id", "source_id"),
        "payload",
        CANDLE_PAYLOAD,
    )
    return responses.withColumn("reason", reason)


def get_valid_responses(raw_candles: DataFrame) -> DataFrame:
    """Return the decoded responses that can be exploded, without validating symbols or deduplicating."""
    return screening.filter_accepted(
        decode_responses(raw_candles.filter(screening.is_http_ok()))
    )


def validate_responses(
    raw_candles: DataFrame, listed_keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and decode responses. If `listed_keys` is given, reject those with no match in it."""
    responses = decode_responses(raw_candles.dropDuplicates(["response_id"]))
    return (
        responses
        if listed_keys is None
        else screening.reject_unlisted(responses, listed_keys, skewed_like=raw_candles)
    )


def explode_candles(responses: DataFrame) -> DataFrame:
    """Explode accepted responses into one candle per array position `pos`. Null elements default to 0."""
    zipped = F.arrays_zip(
        *(F.col("document")[key].alias(key) for key in ("t", *CANDLE_ARRAYS.values()))
    )
    candle = F.col("candle")
    non_empty = responses.filter(array_length(F.col("document.t")) > 0)
    return non_empty.select(
        "source_id", "job_run_id", "symbol", F.posexplode(zipped).alias("pos", "candle")
    ).select(
        "source_id",
        "pos",
        "job_run_id",
        "symbol",
        F.timestamp_seconds(F.coalesce(candle["t"], F.lit(0))).alias("ts"),
        *(
            F.coalesce(candle[key], F.lit(0).cast("float")).alias(name)
            for name, key in CANDLE_ARRAYS.items()
        ),
    )


def find_ragged_responses(raw_candles: DataFrame) -> DataFrame:
    """Return one row per response whose arrays differ in length, with the first mismatched field and both lengths."""
    ragged = decode_responses(raw_candles.filter(screening.is_http_ok())).filter(
        F.col("reason") == screening.RAGGED
    )
    mismatches = ragged.withColumn("mismatch", first_length_mismatch(F.col("document")))
    return mismatches.select(
        F.col("source_id").alias("response_id"), "job_run_id", "symbol", "mismatch.*"
    ).distinct()


def validate_updates(
    candle_updates: DataFrame, stocks: DataFrame | None = None
) -> DataFrame:
    """Add each update's reject `reason` and its values as a JSON `payload`, and rename `update_id` to `source_id`.

    An update requires a timestamp and a symbol, which must exist in `stocks` if given and be non-empty otherwise.
    Duplicates are kept.
    """
    symbol = F.col("symbol") if stocks is not None else F.nullif("symbol", F.lit(""))
    reason = F.when(symbol.isNull(), screening.SYMBOL_MISSING).when(
        F.col("ts").isNull(), screening.TIME_MISSING
    )
    updates = candle_updates.withColumnRenamed("update_id", "source_id").withColumns(
        {
            "reason": reason,
            "payload": F.to_json(F.struct("ts", *CANDLE_VALUES), {"timeZone": "UTC"}),
        }
    )
    return (
        updates
        if stocks is None
        else screening.reject_unlisted(updates, stocks.select("symbol"))
    )
