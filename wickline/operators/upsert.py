"""Change detection for upserts: classify incoming rows as new, changed or identical to the stored rows.

All value comparisons are null-safe: null equals null and differs from every other value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK_BITS = 16


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols`.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*non_key_cols), F.struct(*version_cols))
    return (
        df.groupBy(*key)
        .agg(latest.alias("_winner"))
        .select(*key, "_winner.*")
        .select(*df.columns)
    )


def filter_newer_than_stored(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the incoming rows (one per key) that are newer than the stored version; `is_new` flags new keys.

    A stored row with a null version is treated as older than any incoming row.
    """
    joined = incoming.join(
        stored.select(*key, F.struct(*version_cols).alias("_stored")), list(key), "left"
    )
    is_new = F.col("_stored").isNull()
    return (
        joined.filter(is_new | (F.struct(*version_cols) > F.col("_stored")))
        .withColumn("is_new", is_new)
        .drop("_stored")
    )


def classify(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    value_cols: Iterable[str],
) -> DataFrame:
    """Add the matching `stored` row and an `action` (insert, update or noop) to the incoming rows (one per key)."""
    value_cols = list(value_cols)
    non_key_cols = [name for name in stored.columns if name not in key]
    joined = incoming.join(
        stored.select(*key, F.struct(*non_key_cols).alias("stored")), list(key), "left"
    )
    is_unchanged = F.struct(*value_cols) == F.struct(
        *(f"stored.{name}" for name in value_cols)
    )
    action = (
        F.when(F.col("stored").isNull(), "insert")
        .when(is_unchanged, "noop")
        .otherwise("update")
    )
    return joined.withColumn("action", action)


def get_modified_rows(classified: DataFrame) -> DataFrame:
    """Return the inserts and updates from the output of `classify`, with `is_new` set for inserts."""
    return classified.filter(F.col("action") != "noop").withColumn(
        "is_new", F.col("action") == "insert"
    )


def replay_upserts(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    value_cols: Iterable[str],
    applied: str | None = None,
) -> DataFrame:
    """Compute, in a single batch, the result of upserting the incoming records one at a time.

    Records are ordered by `job_run_id`, `source_id` and, if present, `pos`. A record is a change if and
    only if it differs from the previous record (or from the stored row, for the first one), so no loop is
    needed. To avoid sending all versions of a hot key to one task, records are first summarized within
    chunks of adjacent ids, and only the chunk summaries are then ordered per key.

    `applied` names a stored column holding the (job_run_id, source_id) of the latest record applied so far. Chunks
    of older records have no effect, and a chunk that spans that version contributes only its last record.

    Returns one row per key, run and chunk, with the chunk's last record and the `stored` row. `offered`, `inserted`
    and `updated` count its records, inserts and updates. The row flagged `is_final` holds the resulting values
    and, in `changed_by`, the (job_run_id, source_id) of the key's last change, if any.
    """
    value_cols = list(value_cols)
    chunk_key = [*key, "job_run_id", "_chunk"]
    chunk_window = Window.partitionBy(*chunk_key).orderBy(
        *(name for name in ("source_id", "pos") if name in incoming.columns)
    )
    records = incoming.withColumns(
        {
            "_chunk": F.shiftright("source_id", _CHUNK_BITS),
            "_last": F.struct(*value_cols),
        }
    )
    records = records.withColumns(
        {
            "_first": F.first("_last").over(chunk_window),
            "_first_id": F.first("source_id").over(chunk_window),
            "_revising_id": F.when(
                F.col("_last") != F.lag("_last").over(chunk_window), F.col("source_id")
            ),
            "_closes": F.lead("source_id").over(chunk_window).isNull(),
            "offered": F.count("*").over(chunk_window),
        }
    )
    revision_stats = F.count("_revising_id").over(chunk_window), F.max(
        "_revising_id"
    ).over(chunk_window)
    chunks = records.withColumn(
        "_course",
        _summarize_chunk(F.col("_first"), F.col("_first_id"), *revision_stats),
    ).filter("_closes")

    non_key_cols = [name for name in stored.columns if name not in key]
    joined = chunks.join(
        stored.select(*key, F.struct(*non_key_cols).alias("stored")), list(key), "left"
    )
    is_current = F.lit(True)
    summary = F.col("_course")
    if applied:
        applied_version = F.col(f"stored.{applied}")
        is_current = applied_version.isNull() | (
            F.struct("job_run_id", "source_id") >= applied_version
        )
        overlaps_applied = (
            F.struct("job_run_id", F.col("_first_id").alias("source_id"))
            <= applied_version
        )
        last_record_summary = _summarize_chunk(
            F.col("_last"), F.col("source_id"), F.lit(0), F.lit(None)
        )
        joined = joined.withColumn(
            "_course", F.when(overlaps_applied, last_record_summary).otherwise(summary)
        )

    key_window = Window.partitionBy(*key).orderBy("job_run_id", "_chunk")
    stored_values = F.when(
        F.isnotnull("stored"), F.struct(*(f"stored.{name}" for name in value_cols))
    )
    previous_values = F.lag(F.when(is_current, F.col("_last"))).over(key_window)
    joined = joined.withColumn("_standing", F.coalesce(previous_values, stored_values))
    is_insert = F.isnull("_standing")
    starts_with_change = is_insert | (
        is_current & (F.col("_standing") != summary["first"])
    )
    last_change_id = F.coalesce(
        summary["revising_id"], F.when(starts_with_change, summary["first_id"])
    )
    change_version = F.when(
        last_change_id.isNotNull(),
        F.struct("job_run_id", last_change_id.alias("source_id")),
    )
    return joined.select(
        *key,
        "job_run_id",
        "source_id",
        "_last.*",
        "stored",
        "offered",
        is_insert.cast("long").alias("inserted"),
        (summary["revisions"] + (starts_with_change & ~is_insert).cast("long")).alias(
            "updated"
        ),
        (is_current & F.lead("source_id").over(key_window).isNull()).alias("is_final"),
        F.max(change_version).over(key_window).alias("changed_by"),
    )


def _summarize_chunk(
    first: Column, first_id: Column, revision_count: Column, last_revision_id: Column
) -> Column:
    """Build a chunk summary: its first record, how many records differ from their predecessor, and the last such id."""
    fields = {
        "first": first,
        "first_id": first_id,
        "revisions": revision_count,
        "revising_id": last_revision_id,
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def count_upsert_effects(upsert_results: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of `replay_upserts` into staged, modified, inserted, updated and unchanged row counts."""
    staged = F.sum("offered")
    inserted = F.sum("inserted")
    updated = F.sum("updated")
    return upsert_results.groupBy(*group_cols).agg(
        staged.alias("rows_staged"),
        (inserted + updated).alias("rows_modified"),
        inserted.alias("inserted"),
        updated.alias("updated"),
        (staged - inserted - updated).alias("unchanged"),
    )
