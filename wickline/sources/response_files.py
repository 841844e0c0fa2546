"""Candle responses written by a fetcher as JSON Lines, partitioned into `job_run_id=<run>` directories.

Each line has the form `{"id": ..., "symbol": ..., "from": ..., "to": ..., "data": <payload>}`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.strict_json import with_parsed_json
from wickline.schemas import CANDLE_PAYLOAD, LONG, TEXT, struct
from wickline.sources.candles import array_length, first_length_mismatch
from wickline.sources.screening import HTTP_OK

RESPONSE_LINE = struct(
    id=LONG, symbol=TEXT, data=CANDLE_PAYLOAD, **{"from": LONG, "to": LONG}
)
LINE_STATUSES = ("corrupt", "without_candles", "ragged", "sound")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each `line` with its run id, request fields, payload as `document`, and a status from `LINE_STATUSES`.

    `job_run_id` comes from the directory name, so filtering on it prunes the other runs' partitions.
    """
    raw_lines = spark.read.text(input_dir)
    run_id = F.col("job_run_id") if "job_run_id" in raw_lines.columns else F.lit(None)
    lines = with_parsed_json(
        raw_lines.withColumn("job_run_id", run_id.cast("long")), "value", RESPONSE_LINE
    )
    arrays = F.col("document.data")
    status = (
        F.when(arrays.isNull(), "corrupt")
        .when(array_length(arrays["t"]) == 0, "without_candles")
        .when(first_length_mismatch(arrays).isNotNull(), "ragged")
        .otherwise("sound")
    )
    return lines.select(
        "job_run_id",
        "document.id",
        "document.symbol",
        F.col("document.from").alias("from_epoch"),
        F.col("document.to").alias("to_epoch"),
        arrays.alias("document"),
        status.alias("condition"),
        F.col("value").alias("line"),
    )


def read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines as HTTP 200 responses ready to load, keeping the raw `line`. Corrupt lines have a null payload.

    A line without an id gets a surrogate id: a negative hash of its run id and text, independent of its file.
    """
    surrogate_id = F.xxhash64("job_run_id", "line").bitwiseOR(F.lit(-(2**63)))
    missing_run_error = F.raise_error(
        f"the files must lie in folders named job_run_id=<run> inside {input_dir}"
    )
    return read_lines(spark, input_dir).select(
        F.coalesce("id", surrogate_id).alias("response_id"),
        F.coalesce("job_run_id", missing_run_error).alias("job_run_id"),
        "symbol",
        "from_epoch",
        "to_epoch",
        F.lit(HTTP_OK).alias("http_status"),
        F.to_json("document").alias("payload"),
        "line",
    )


def inspect_files(
    spark: SparkSession, input_dir: str, quarantine_dir: str
) -> DataFrame:
    """Quarantine corrupt lines in a new directory, and return each run's line counts by status and candle count."""
    lines = read_lines(spark, input_dir)
    status = F.col("condition")
    lines.filter(status == "corrupt").select("job_run_id", "line").write.parquet(
        quarantine_dir
    )
    return lines.groupBy("job_run_id").agg(
        F.count("*").alias("lines"),
        *(F.count_if(status == name).alias(name) for name in LINE_STATUSES),
        F.sum(F.when(status == "sound", F.array_size("document.t")).otherwise(0)).alias(
            "candles"
        ),
    )
