"""Named audit queries for the tables in an input directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.audits import histories, integrity, vendor
from wickline.scratch import checkpoint
from wickline.sources.tables import Inputs

log = logging.getLogger(__name__)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols per run whose requests succeeded on the first attempt, after retries, or never."""
    inputs = Inputs(spark, data_dir)
    return vendor.summarize_retries(inputs.raw_candles, inputs.raw_profiles)


def stray_candle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses with out-of-range, duplicate or out-of-order candle timestamps."""
    return vendor.find_timestamp_anomalies(Inputs(spark, data_dir).raw_candles)


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candle mismatches per symbol between the vendor responses and the update feed."""
    inputs = Inputs(spark, data_dir)
    return vendor.reconcile_sources(inputs.raw_candles, inputs.candle_updates)


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing symbols, runs or job definitions."""
    return integrity.find_orphaned_keys(
        [*schemas.STORED_TABLES, *schemas.INCOMING_TABLES], Inputs(spark, data_dir).read
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and default values in every column of the staging tables and the update feed."""
    return integrity.count_missing_values(
        [*schemas.STAGE_TABLES, schemas.CANDLE_UPDATES], Inputs(spark, data_dir).read
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by the job run that last wrote them."""
    inputs = Inputs(spark, data_dir)
    return integrity.run_lineage(
        inputs.job_definitions,
        inputs.job_runs,
        inputs.stocks,
        inputs.profiles,
        inputs.candles,
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness, freshness and unconfirmed candle counts for each stock's history."""
    inputs = Inputs(spark, data_dir)
    return histories.audit_coverage(
        inputs.stocks, inputs.profiles, inputs.candles, inputs.job_runs
    )


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's history, which incremental fetches from the high-water mark never backfill."""
    return histories.find_gaps(Inputs(spark, data_dir).candles)


def candle_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored candles with invalid or anomalous values."""
    return histories.find_rule_violations(Inputs(spark, data_dir).candles)


def frozen_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with an unchanged close, which may indicate a stale feed or a trading suspension."""
    return histories.find_stale_price_periods(Inputs(spark, data_dir).candles)
