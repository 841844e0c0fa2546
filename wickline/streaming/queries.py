"""Entry points for streaming jobs over the raw tables in an input directory.

Each job processes the available input, `files_per_batch` files at a time, and returns its final table. If `every`
sets a trigger interval, it keeps polling for new files instead. Use `arrivals` to read the raw tables from a separate
directory. The job's tables and checkpoint are stored under `folder`, which defaults to a new subdirectory of the
shared checkpoint directory. Restarting with the same `folder` resumes the job.
"""

from pyspark.sql import DataFrame, SparkSession

from wickline.schemas import (
    CANDLE_UPDATES,
    RAW_CANDLES,
    RAW_LISTINGS,
    RAW_PROFILES,
    TableSpec,
)
from wickline.scratch import new_scratch_path
from wickline.sources.tables import Inputs
from wickline.streaming import feed, loads, monitors
from wickline.streaming.runner import FILES_PER_BATCH, read_table_stream


class _JobLocations:
    """Input and output locations for a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None,
        arrivals: str | None,
        batch_files: int,
    ):
        self.inputs = Inputs(spark, data_dir)
        self.folder = folder or new_scratch_path(spark, "stream")
        self._arrivals = Inputs(spark, arrivals or data_dir)
        self._batch_files = batch_files

    def stream(self, spec: TableSpec) -> DataFrame:
        return read_table_stream(self._arrivals, spec, self.folder, self._batch_files)


def stream_load_stocks(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming listings into the stock table, tracking when each symbol was last listed."""
    locations = _JobLocations(spark, data_dir, folder, arrivals, files_per_batch)
    job = loads.stock_load(
        locations.stream(RAW_LISTINGS), locations.inputs.stocks, locations.folder
    )
    return job.run(every).drop(*loads.VERSION_COLUMNS)


def stream_load_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming responses into the profile table."""
    locations = _JobLocations(spark, data_dir, folder, arrivals, files_per_batch)
    job = loads.profile_load(
        locations.stream(RAW_PROFILES),
        locations.inputs.profiles,
        locations.inputs.stocks,
        locations.folder,
    )
    return (
        job.run(every).drop("job_run_id").withColumnRenamed("source_id", "response_id")
    )


def stream_load_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming responses into the candle table."""
    locations = _JobLocations(spark, data_dir, folder, arrivals, files_per_batch)
    job = loads.candle_load(
        locations.stream(RAW_CANDLES),
        locations.inputs.candles,
        locations.inputs.stocks,
        locations.folder,
    )
    return (
        job.run(every)
        .drop("job_run_id", "pos")
        .withColumnRenamed("source_id", "response_id")
    )


def stream_latest_52wk(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each symbol's current 52-week statistics as new, late and corrected candles arrive."""
    locations = _JobLocations(spark, data_dir, folder, arrivals, files_per_batch)
    job = feed.latest_52wk(
        locations.stream(CANDLE_UPDATES),
        locations.inputs.candles,
        locations.inputs.stocks,
        locations.folder,
    )
    return job.run(every)


def stream_weekly_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly bars from a feed that includes revised and late-arriving candles."""
    locations = _JobLocations(spark, data_dir, folder, arrivals, files_per_batch)
    return feed.weekly_bars(locations.stream(CANDLE_UPDATES), locations.folder).run(
        every
    )


def stream_breakout_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each incoming candle that breaks its symbol's stored 52-week range."""
    locations = _JobLocations(spark, data_dir, folder, arrivals, files_per_batch)
    return feed.breakout_alerts(
        locations.stream(CANDLE_UPDATES), locations.inputs.candles, locations.folder
    ).run(every)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Count successful, throttled, unanswered and failed requests per 15-minute window."""
    locations = _JobLocations(spark, data_dir, folder, arrivals, files_per_batch)
    return monitors.fetch_health(
        locations.stream(RAW_CANDLES), locations.stream(RAW_PROFILES), locations.folder
    ).run(every)


def stream_symbol_completion(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    arrivals: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track which symbols in each run have received both candles and a profile."""
    locations = _JobLocations(spark, data_dir, folder, arrivals, files_per_batch)
    return monitors.symbol_completion(
        locations.stream(RAW_CANDLES), locations.stream(RAW_PROFILES), locations.folder
    ).run(every)
