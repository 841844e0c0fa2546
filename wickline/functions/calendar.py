"""Calendar arithmetic in UTC, with days of 24 hours, whatever the session's time zone is."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000
YEAR_DAYS = 52 * 7
SLICE_DAYS = 28

# A timestamp counts microseconds in 64 bits.
_MAX_EPOCH_MICROS = 2**63 - 1
MAX_EPOCH_SECONDS = _MAX_EPOCH_MICROS // 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(moment: datetime) -> int:
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return (moment - _EPOCH) // timedelta(microseconds=1)


def epoch_seconds(moment: datetime) -> int:
    return epoch_micros(moment) // 1_000_000


def timestamp_literal(moment: datetime) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def add_days(ts: Column | str, days: int) -> Column:
    """Unlike an SQL day interval, this ignores daylight saving. It stops at the ends of time and never overflows."""
    micros = F.unix_micros(ts)
    step = days * DAY_MICROS
    limit = (_MAX_EPOCH_MICROS if days > 0 else -_MAX_EPOCH_MICROS) - step
    return F.timestamp_micros(
        F.when(micros > limit if days > 0 else micros < limit, limit).otherwise(micros)
        + step
    )


def time_slice(ts: Column | str, days: int = SLICE_DAYS) -> Column:
    """The number of the stretch of `days` days that holds `ts`.

    A symbol has at most one candle a second, so a (symbol, slice) group has a fixed upper size
    however large the table and however busy the symbol. Ordered work is partitioned this way.
    """
    return F.floor(F.unix_seconds(ts) / (days * DAY_SECONDS)).cast("int")


def slice_start(number: int) -> Column:
    """The first instant of a `time_slice`, or the nearest one that a timestamp can hold."""
    second = max(
        -MAX_EPOCH_SECONDS, min(MAX_EPOCH_SECONDS, number * SLICE_DAYS * DAY_SECONDS)
    )
    return F.timestamp_seconds(F.lit(second))


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(time_slice(ts, days=1))


def parse_iso_date(text: Column) -> Column:
    """The date written exactly as YYYY-MM-DD in the years 1 to 9999; null for any other text."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
