"""Planning of incremental candle requests to the data vendor."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.calendar import epoch_seconds
from wickline.operators.ranking import with_row_number

# 0001-01-01 00:00:00 UTC: the high-water mark of a symbol without history.
MIN_EPOCH_SECONDS = -62_135_596_800

_TOP_K_ROWS = 100_000


@dataclass(frozen=True)
class RequestOptions:
    """Options for planning candle requests.

    zone: the time zone for day boundaries and naive datetimes.
    resolution: the candle interval, in the vendor's notation.
    start, end: override the computed bounds of every request.
    skip, limit: restrict the plan to one page of symbols; see `paginate`.
    """

    zone: str = "UTC"
    resolution: str = "D"
    start: datetime | None = None
    end: datetime | None = None
    skip: int = -1
    limit: int = -1


def compute_high_water_marks(candles: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return (symbol, latest_ts) for each symbol's latest candle written by a successful run.

    Candles from failed, unfinished or deleted runs are ignored, so they are fetched again.
    """
    successful_runs = job_runs.filter("success").select(F.col("id").alias("job_run_id"))
    return (
        candles.join(successful_runs, "job_run_id", "left_semi")
        .groupBy("symbol")
        .agg(F.max("ts").alias("latest_ts"))
    )


def plan_requests(
    symbols: DataFrame,
    high_water_marks: DataFrame,
    now: datetime,
    options: RequestOptions = RequestOptions(),
) -> DataFrame:
    """Add the time range of each symbol's next candle request, in epoch seconds.

    The range runs from one second after the high-water mark to yesterday's local midnight, unless `options`
    overrides either bound. If the end precedes the start, they are `swapped`, which refetches a few candles.
    """
    zone = options.zone
    yesterday = localize(now, zone).astimezone(ZoneInfo(zone)).date() - timedelta(
        days=1
    )
    end_epoch = F.lit(
        epoch_seconds(
            localize(options.end or datetime.combine(yesterday, time.min), zone)
        )
    ).cast("long")
    if options.start is None:
        start_epoch = (
            F.coalesce(F.unix_seconds("latest_ts"), F.lit(MIN_EPOCH_SECONDS)) + 1
        )
    else:
        start_epoch = F.lit(epoch_seconds(localize(options.start, zone))).cast("long")
    if options.skip > 0 or options.limit >= 0:
        page_symbols = paginate(
            symbols.select("symbol").distinct(), options.skip, options.limit
        )
        symbols = symbols.join(page_symbols, "symbol", "left_semi").select(
            *symbols.columns
        )
    return symbols.join(high_water_marks, "symbol", "left").select(
        *symbols.columns,
        F.lit(options.resolution).alias("resolution"),
        "latest_ts",
        F.least(start_epoch, end_epoch).alias("from_epoch"),
        F.greatest(start_epoch, end_epoch).alias("to_epoch"),
        (end_epoch < start_epoch).alias("swapped"),
    )


def localize(dt: datetime, zone: str) -> datetime:
    """Interpret a naive datetime as local time in `zone`. Aware datetimes are returned unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=ZoneInfo(zone))


def paginate(stocks: DataFrame, skip: int = -1, limit: int = -1) -> DataFrame:
    """Return a page of stocks in symbol order, with the row number as `place`. A negative value disables a bound.

    Early pages use a top-k query. Deep or unbounded pages are numbered with a distributed sort instead.
    """
    skip = max(skip, 0)
    if 0 <= limit <= _TOP_K_ROWS - skip:
        row_number = F.row_number().over(Window.orderBy("symbol")).cast("long")
        ranked = (
            stocks.orderBy("symbol").limit(skip + limit).withColumn("place", row_number)
        )
    else:
        ranked = with_row_number(stocks, [], ["symbol"]).drop("group_size")
    return ranked.filter(
        F.col("place").between(skip + 1, skip + limit)
        if limit >= 0
        else F.col("place") > skip
    )
