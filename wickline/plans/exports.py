"""Export candles to downstream systems."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wickline import files
from wickline.functions.calendar import epoch_micros
from wickline.operators.windows import with_running_aggregates, count_where
from wickline.schemas import (
    CANDLE_ARRAYS,
    CANDLE_KEY,
    CANDLE_VALUES,
    FLOAT,
    INSTANT,
    INT,
    LONG,
    AUDIT_TIMESTAMPS,
    TEXT,
    TableSpec,
    struct,
)
from wickline.scratch import materialize
from wickline.warehouse.table import Table

CANDLES_PER_PAGE = 500

PAGE_SCHEMA = struct(
    symbol=TEXT,
    page=INT,
    from_epoch=LONG,
    to_epoch=LONG,
    t=ArrayType(LONG),
    **dict.fromkeys(CANDLE_ARRAYS.values(), ArrayType(FLOAT)),
)
CHANGED_CANDLES = TableSpec(
    "changed_candles",
    struct(symbol=TEXT, ts=INSTANT, **CANDLE_VALUES, **AUDIT_TIMESTAMPS, change=TEXT),
    key=CANDLE_KEY,
)
CURSOR = TableSpec(
    "export_cursor", struct(exported_until=INSTANT), key=("exported_until",)
)


def export_changes(
    candles: DataFrame, folder: str, since: datetime | None = None
) -> DataFrame:
    """Export the candles modified after a cursor to `folder`, and return them.

    The cursor is `since`, falling back to the one saved by the last export; if neither exists, all candles are
    exported. The export is idempotent: candle versions already in an earlier batch are skipped, so a rerun
    (e.g. after a crash) writes no duplicates. The new cursor is saved only after the batch is written.
    """
    spark = candles.sparkSession
    batches = Table(spark, f"{folder}/batches", CHANGED_CANDLES)
    cursor = Table(spark, f"{folder}/cursor", CURSOR)
    start_micros = (
        epoch_micros(since)
        if since
        else cursor.read().agg(F.unix_micros(F.max("exported_until"))).first()[0]
    )

    def is_after_cursor(timestamp_col: str) -> Column:
        return (
            F.lit(True)
            if start_micros is None
            else F.col(timestamp_col) > F.timestamp_micros(F.lit(start_micros))
        )

    change_type = F.when(is_after_cursor("created"), "insert").otherwise("update")
    changed = (
        candles.filter(is_after_cursor("modified"))
        .withColumn("change", change_type)
        .select(*CHANGED_CANDLES.columns)
    )
    changed = pending = materialize(changed)
    high_water_mark = changed.agg(F.unix_micros(F.max("modified"))).first()[0]
    if high_water_mark is None:
        return changed
    if batch_paths := [files.as_glob(batch.folder) for batch in batches.commits()]:
        exported = (
            spark.read.schema(CHANGED_CANDLES.schema)
            .parquet(*batch_paths)
            .filter(is_after_cursor("modified"))
        )
        version = F.struct(*CANDLE_KEY, *CANDLE_VALUES, "modified")
        pending = changed.join(
            exported.select(version.alias("sent")),
            version == F.col("sent"),
            "left_anti",
        )
    if not pending.isEmpty():
        batches.replace(pending)
    cursors = cursor.read().union(
        spark.range(1).select(F.timestamp_micros(F.lit(high_water_mark)))
    )
    cursor.replace(cursors.agg(F.max("exported_until").alias("exported_until")))
    return changed


def pack_pages(candles: DataFrame, page_size: int = CANDLES_PER_PAGE) -> DataFrame:
    """Paginate each symbol's candles in time order, as parallel arrays in the vendor's payload format."""
    numbered = with_running_aggregates(
        candles.select(*CANDLE_KEY, *CANDLE_VALUES),
        before={"number": count_where(F.lit(True))},
    )
    candle = F.struct(
        F.unix_seconds("ts").alias("t"),
        *(F.col(name).alias(key) for name, key in CANDLE_ARRAYS.items()),
    )
    page = F.floor((F.col("number") - 1) / page_size).cast("int").alias("page")
    pages = numbered.groupBy("symbol", page).agg(
        F.sort_array(F.collect_list(candle)).alias("candles")
    )
    return pages.select(
        "symbol",
        "page",
        F.element_at("candles.t", 1).alias("from_epoch"),
        F.element_at("candles.t", -1).alias("to_epoch"),
        *(f"candles.{key}" for key in ("t", *CANDLE_ARRAYS.values())),
    )


def write_pages(candles: DataFrame, folder: str) -> None:
    """Write the output of `pack_pages` as JSON Lines to a new folder."""
    pack_pages(candles).write.json(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).json(folder, mode="FAILFAST")
