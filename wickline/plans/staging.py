"""Upserts into the stage tables. A row's run id and modified timestamp are updated only when its values change.

Each row also tracks the latest version received from each feed, whether or not it changed the row. An older version
that arrives in a later call therefore has no effect.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.calendar import timestamp_literal
from wickline.functions.strict_json import with_parsed_json
from wickline.operators.footprint import Footprint
from wickline.operators.upsert import replay_upserts
from wickline.schemas import (
    CANDLE_KEY,
    CANDLE_PAYLOAD,
    CANDLE_VALUES,
    FETCHED,
    PROFILE_VALUES,
    SOURCE,
    AUDIT_TIMESTAMPS,
    STOCK_VALUES,
)
from wickline.scratch import checkpoint
from wickline.sources import screening
from wickline.sources.candles import explode_candles
from wickline.sources.listings import decode_listings
from wickline.sources.profiles import decode_profiles
from wickline.warehouse.layout import CANDLES, PROFILES, STOCKS, Warehouse
from wickline.warehouse.table import CHANGED_IN

_COMPARED_COLUMNS = {
    STOCKS: STOCK_VALUES,
    PROFILES: PROFILE_VALUES,
    CANDLES: CANDLE_VALUES,
}


def read_landed_records(warehouse: Warehouse, source: str) -> DataFrame:
    """Read a landing table and parse its payloads into typed rows."""
    return parse_landed_records(warehouse.landing[source].read(), source)


def parse_landed_records(landed: DataFrame, source: str) -> DataFrame:
    """Parse a source's accepted payloads into typed rows."""
    if source == CANDLES:
        return explode_candles(with_parsed_json(landed, "payload", CANDLE_PAYLOAD))
    if source == PROFILES:
        return decode_profiles(
            landed.withColumn("http_status", F.lit(screening.HTTP_OK))
        )
    return decode_listings(landed)


def compute_upsert_effects(
    warehouse: Warehouse,
    target: str,
    updates: DataFrame,
    label: str = "",
    feed: str = FETCHED,
) -> DataFrame:
    """Compute the effects of applying a feed's updates to a stage table in order; see `replay_upserts`.

    If the updates were already committed under `label`, the result is the same as on the first attempt.
    """
    table, footprint = warehouse.stage[target], None
    if target == CANDLES:
        updates = checkpoint(updates)
        footprint = Footprint.of(updates)
    stored = table.read(within=footprint, before=label, versions=True)
    return checkpoint(
        replay_upserts(
            updates, stored, table.spec.key, _COMPARED_COLUMNS[target], applied=feed
        )
    )


def commit_upsert_effects(
    warehouse: Warehouse,
    target: str,
    effects: DataFrame,
    now: datetime,
    label: str = "",
    feed: str = FETCHED,
) -> None:
    """Commit the result of `compute_upsert_effects` atomically and at most once per label."""
    table = warehouse.stage[target]
    is_changed = F.isnotnull("changed_by")
    new_values = {
        **{name: F.col(name) for name in _COMPARED_COLUMNS[target]},
        "job_run_id": F.col("changed_by.job_run_id"),
        "created": F.coalesce("stored.created", timestamp_literal(now)),
        "modified": timestamp_literal(now),
        SOURCE: F.col("changed_by.source_id"),
        CHANGED_IN: F.lit(None),
    }
    version = F.struct("job_run_id", "source_id")
    columns = {name: F.col(f"stored.{name}") for name in table.spec.notes}
    columns |= {feed: version, "is_new": F.isnull("stored")}
    columns |= {
        name: F.when(is_changed, value).otherwise(F.col(f"stored.{name}"))
        for name, value in new_values.items()
    }
    needs_write = is_changed | ~version.eqNullSafe(F.col(f"stored.{feed}"))
    table.upsert(
        effects.filter(F.col("is_final") & needs_write).withColumns(columns), label
    )


def get_candle_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the candles inserted or updated since the import, each with the id of the input row that last changed it."""
    upserted = warehouse.candles.read(versions=True).filter(F.isnotnull(SOURCE))
    return upserted.select(
        *CANDLE_KEY,
        "job_run_id",
        F.col(SOURCE).alias("response_id"),
        *CANDLE_VALUES,
        *AUDIT_TIMESTAMPS,
    )
