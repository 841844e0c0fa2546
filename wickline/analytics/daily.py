"""Daily time series used as input to most indicators.

After aggregating to one row per symbol and date, each symbol has at most 366 rows per year, so windows
partitioned by symbol are safe from skew. For the same reason, a table with one row per date is small
enough to sort globally and broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.calendar import DAY_MICROS, DAY_SECONDS, YEAR_DAYS, utc_date
from wickline.functions.values import as_double
from wickline.operators.partitions import repartition_by_size
from wickline.operators.windows import WindowAggregates, trailing

_PARTS_PER_SUM = 10


def aggregate_daily(candles: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate candles to one row per `symbol` and UTC `day`, partitioned by symbol.

    Each of the `aggregates` must be aliased to its input column and be able to merge its own partial results.

    Most candles start at midnight, and a symbol has at most one of these per day, so they are shuffled
    only once, by symbol. Intraday candles are pre-aggregated by day, which reduces a skewed symbol to at
    most two rows per day before it is shuffled to one task. Triggers a count to size the partitions.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "day").agg(F.max("ts").alias("ts"), *aggregates)

    dated = candles.withColumn("day", utc_date("ts"))
    is_midnight = F.unix_micros("ts") % DAY_MICROS == 0
    intraday = aggregate_by_day(dated.filter(~is_midnight))
    combined = dated.filter(is_midnight).select(*intraday.columns).union(intraday)
    return aggregate_by_day(
        repartition_by_size(combined, candles.count(), "symbol")
    ).drop("ts")


def daily_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by day."""
    return Window.partitionBy("symbol").orderBy("day")


def with_trailing_year_aggregates(
    daily: DataFrame, aggregates: WindowAggregates, *, include_today: bool = True
) -> DataFrame:
    """Add trailing 364-day aggregates to daily rows.

    At daily grain, slices can be as long as the window. Each window then combines just two partial
    aggregates, and rows that are already partitioned by symbol are not shuffled again.
    """
    timestamped = daily.withColumn(
        "ts", F.timestamp_seconds(F.unix_date("day").cast("long") * DAY_SECONDS)
    )
    aggregated = trailing(
        timestamped,
        {YEAR_DAYS: aggregates},
        include_current=include_today,
        slice_days=YEAR_DAYS,
        by_symbol=True,
    )
    return aggregated.drop("ts")


def with_moving_sums(
    daily: DataFrame, value: Column, lengths: Iterable[int]
) -> DataFrame:
    """Add `sum_<n>` over each symbol's last n daily rows for each length; null until n rows are available.

    A sliding frame would re-sum all n values for every row. Instead, longer sums are built from
    a few lagged shorter sums.
    """
    result = daily.withColumn("sum_1", value)
    computed_lengths = [1]
    for length in sorted(lengths):
        while (
            base_length := max(n for n in computed_lengths if length % n == 0)
        ) < length:
            divisors = [
                count
                for count in range(2, length // base_length + 1)
                if length % (base_length * count) == 0
            ]
            num_parts = max(
                (count for count in divisors if count <= _PARTS_PER_SUM),
                default=divisors[0],
            )
            lagged_sums = (
                F.lag(f"sum_{base_length}", base_length * step).over(daily_window())
                for step in range(1, num_parts)
            )
            result = result.withColumn(
                f"sum_{base_length * num_parts}",
                sum(lagged_sums, F.col(f"sum_{base_length}")),
            )
            computed_lengths.append(base_length * num_parts)
    return result


def daily_closes(candles: DataFrame) -> DataFrame:
    """Return (symbol, day, close) with the last positive close of each UTC date."""
    return aggregate_daily(
        candles.filter(F.col("close") > 0), F.max_by("close", "ts").alias("close")
    )


def daily_closes_with_previous(candles: DataFrame) -> DataFrame:
    """Return daily closes with the symbol's `previous_close`, regardless of gaps between dates."""
    return daily_closes(candles).withColumn(
        "previous_close", F.lag("close").over(daily_window())
    )


def gross_return() -> Column:
    return as_double("close") / as_double("previous_close")


def log_returns(candles: DataFrame) -> DataFrame:
    """Return (symbol, day, log_return), starting from each symbol's second daily close."""
    closes = daily_closes_with_previous(candles).filter(
        F.col("previous_close").isNotNull()
    )
    return closes.select("symbol", "day", F.log(gross_return()).alias("log_return"))


def month_closes(closes: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate daily `closes` to one row per symbol and calendar month, with any additional `aggregates`.

    `close` is the month's last close, `month_high` its highest, and `top_close` the highest in the 52 weeks
    up to the last close. Only one window per month is needed, so each is computed from the daily closes
    of the 13 months that can overlap it, instead of sliding a frame over every day.
    """
    monthly = closes.groupBy("symbol", F.trunc("day", "month").alias("month")).agg(
        F.max("day").alias("day"),
        F.max_by("close", "day").alias("close"),
        F.max("close").alias("month_high"),
        F.collect_list(F.struct("day", "close")).alias("_days"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    year_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-YEAR_DAYS, 0)
    )
    monthly = monthly.withColumns(
        {
            "_oldest": F.first("_days").over(year_window),
            "_highs": F.collect_list("month_high").over(year_window),
        }
    )
    boundary_closes = F.filter(
        "_oldest", lambda daily: daily["day"] >= F.date_sub("day", YEAR_DAYS)
    )["close"]
    high_52wk = F.array_max(
        F.concat(boundary_closes, F.slice("_highs", 2, F.size("_highs")))
    )
    return monthly.withColumn("top_close", high_52wk).drop("_days", "_oldest", "_highs")


def next_month_value(column: str) -> Column:
    """Return the next calendar month's value of a `month_closes` column; null if that month is missing."""
    is_consecutive = F.lead("month").over(daily_window()) == F.add_months("month", 1)
    return F.when(is_consecutive, F.lead(column).over(daily_window()))


def market_calendar(candles: DataFrame) -> DataFrame:
    """Return one row per date with a candle. A market day has candles for at least two symbols.

    Market days are numbered from 1; `days_through` counts those up to and including the date and `days_before`
    those before it. Symbols are compared by two 64-bit hashes, so each task shuffles just one row per date.
    """
    hashes = [F.xxhash64(F.lit(seed), "symbol") for seed in (1, 2)]
    has_multiple_symbols = F.greatest(
        *(F.min(digest) < F.max(digest) for digest in hashes)
    )
    dates = candles.groupBy(utc_date("ts").alias("day")).agg(
        has_multiple_symbols.alias("is_market_day")
    )
    calendar = dates.withColumn(
        "days_through",
        F.count_if("is_market_day").over(Window.orderBy("day")).cast("int"),
    )
    return calendar.withColumn(
        "days_before", F.col("days_through") - F.col("is_market_day").cast("int")
    )
