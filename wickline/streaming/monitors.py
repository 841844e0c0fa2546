"""Monitor the fetcher using its candle and profile response streams.

These are standard stateful aggregations: Spark manages the state, and each batch emits the updated groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.schemas import INSTANT, LONG, TEXT, TableSpec, struct
from wickline.sources.attempts import union_fetch_attempts
from wickline.sources.screening import HTTP_OK, HTTP_THROTTLED, is_http_ok
from wickline.streaming.runner import StreamJob
from wickline.warehouse.layout import CANDLES, PROFILES
from wickline.warehouse.table import Table

FETCH_HEALTH = TableSpec(
    "fetch_health",
    struct(
        kind=TEXT,
        window_start=INSTANT,
        responses=LONG,
        answered=LONG,
        throttled=LONG,
        silent=LONG,
        failed=LONG,
    ),
    ("kind", "window_start"),
)
COMPLETION = TableSpec(
    "symbol_completion",
    struct(
        job_run_id=LONG,
        symbol=TEXT,
        candles_at=INSTANT,
        profile_at=INSTANT,
        state=TEXT,
        completed_at=INSTANT,
    ),
    ("job_run_id", "symbol"),
)


def fetch_health(
    raw_candles: DataFrame,
    raw_profiles: DataFrame,
    folder: str,
    window: str = "15 minutes",
    lateness: str | None = None,
) -> StreamJob:
    """Count successful, throttled, unanswered and failed requests by kind and fetch-time window.

    Deduplication keeps every response ID in state. Setting `lateness` (e.g. "30 days") bounds that state
    with a watermark, at the cost of dropping responses that arrive later than the threshold.
    """
    status = F.col("http_status")
    responses = union_fetch_attempts(raw_candles, raw_profiles)
    if lateness:
        responses = responses.withWatermark("fetched_at", lateness)
    deduplicated = responses.dropDuplicates(["kind", "response_id", "fetched_at"])
    counts = deduplicated.groupBy("kind", F.window("fetched_at", window)).agg(
        F.count("*").alias("responses"),
        F.count_if(status == HTTP_OK).alias("answered"),
        F.count_if(status == HTTP_THROTTLED).alias("throttled"),
        F.count_if(status.isNull()).alias("silent"),
        F.count_if(~status.isin(HTTP_OK, HTTP_THROTTLED)).alias("failed"),
    )
    return _build_upsert_job(
        counts.withColumn("window_start", F.col("window.start")), folder, FETCH_HEALTH
    )


def symbol_completion(
    raw_candles: DataFrame, raw_profiles: DataFrame, folder: str
) -> StreamJob:
    """Track the first successful candle and profile fetch times for each run and symbol.

    Aggregating the union keeps two timestamps per key in state, whereas a stream-stream join would keep every row.
    """
    grouped_attempts = union_fetch_attempts(raw_candles, raw_profiles).groupBy(
        *COMPLETION.key
    )
    first_successes = grouped_attempts.agg(
        F.min(
            F.when(is_http_ok() & (F.col("kind") == CANDLES), F.col("fetched_at"))
        ).alias("candles_at"),
        F.min(
            F.when(is_http_ok() & (F.col("kind") == PROFILES), F.col("fetched_at"))
        ).alias("profile_at"),
    )
    has_candles = F.isnotnull("candles_at")
    has_profile = F.isnotnull("profile_at")
    is_complete = has_candles & has_profile
    state = (
        F.when(is_complete, "complete")
        .when(has_candles, "candles_only")
        .when(has_profile, "profile_only")
    )
    completion = first_successes.withColumns(
        {
            "state": state.otherwise("failed"),
            "completed_at": F.when(is_complete, F.greatest("candles_at", "profile_at")),
        }
    )
    return _build_upsert_job(completion, folder, COMPLETION)


def _build_upsert_job(updates: DataFrame, folder: str, spec: TableSpec) -> StreamJob:
    table = Table(updates.sparkSession, f"{folder}/{spec.name}", spec)

    def process_batch(batch: DataFrame, label: str) -> None:
        if table.has(label):
            # Spark only commits state when the batch is consumed, so a replayed batch must still be evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(batch, label)

    return StreamJob(updates, process_batch, table, folder)
