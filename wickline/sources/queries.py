"""Named queries that decode the raw tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.schemas import PROFILE_VALUES, REJECTS, STOCK_VALUES
from wickline.scratch import new_scratch_path
from wickline.sources import candles, listings, profiles, screening
from wickline.sources.tables import Inputs


def validate_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every decoded listing entry with a `verdict`: "valid" if accepted for staging, else the reject reason."""
    return listings.validate_listings(Inputs(spark, data_dir).raw_listings).select(
        F.col("source_id").alias("entry_id"),
        "job_run_id",
        "symbol",
        *STOCK_VALUES,
        F.coalesce("reason", F.lit("valid")).alias("verdict"),
    )


def decode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid profile response as a typed row, with a flag for an unparseable IPO date."""
    responses = (
        Inputs(spark, data_dir)
        .raw_profiles.filter(screening.is_http_ok())
        .dropDuplicates(["response_id"])
    )
    return screening.filter_accepted(profiles.decode_profiles(responses)).select(
        F.col("source_id").alias("response_id"),
        "job_run_id",
        "symbol",
        *PROFILE_VALUES,
        "ipo_unreadable",
    )


def unfold_candle_payloads(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Explode valid responses into candles, flagging the last one per response and timestamp.

    Rejected responses are written with their reasons to `quarantine` under `folder`.
    """
    responses = candles.validate_responses(Inputs(spark, data_dir).raw_candles)
    folder = folder or new_scratch_path(spark, "unfolded")
    screening.filter_rejected(responses).select(*REJECTS.columns).write.parquet(
        f"{folder}/quarantine"
    )
    is_last = (
        F.lead("pos")
        .over(Window.partitionBy("source_id", "ts").orderBy("pos"))
        .isNull()
    )
    exploded = candles.explode_candles(screening.filter_accepted(responses)).withColumn(
        "is_last", is_last
    )
    return exploded.withColumnRenamed("source_id", "response_id")


def ragged_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candle responses whose parallel arrays differ in length."""
    return candles.find_ragged_responses(Inputs(spark, data_dir).raw_candles)
