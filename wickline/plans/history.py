"""Rebuild change history from raw data, since staging tables keep only a row's latest version and never delete."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.joins import lookup_join
from wickline.operators.windows import (
    max_of,
    min_of,
    with_running_aggregates,
    count_where,
)
from wickline.schemas import (
    INSTANT,
    INT,
    LONG,
    PROFILE_VALUES,
    STOCK_VALUES,
    TEXT,
    TableSpec,
    struct,
)
from wickline.scratch import checkpoint
from wickline.sources import screening
from wickline.sources.listings import get_listings_per_run
from wickline.sources.profiles import decode_profiles

TRACKED_FIELDS = {
    name: PROFILE_VALUES[name]
    for name in ("name", "exchange", "industry", "shares_outstanding")
}
PROFILE_VERSIONS = TableSpec(
    "profile_versions",
    struct(
        symbol=TEXT,
        version=INT,
        job_run_id=LONG,
        **TRACKED_FIELDS,
        valid_from=INSTANT,
        valid_to=INSTANT,
    ),
    key=("symbol", "version"),
    optional=("valid_to",),
)


def detect_listing_changes(raw_listings: DataFrame) -> DataFrame:
    """Return the symbols added, removed or changed in each run, compared with the previous run."""
    listings = checkpoint(get_listings_per_run(raw_listings))
    run_window = Window.orderBy("job_run_id")
    runs = listings.select("job_run_id").distinct()
    adjacent_runs = runs.withColumns(
        {
            "previous_run": F.lag("job_run_id").over(run_window),
            "next_run": F.lead("job_run_id").over(run_window),
        }
    )
    entries = lookup_join(listings, adjacent_runs, "job_run_id").withColumn(
        "texts", F.struct(*STOCK_VALUES)
    )
    new = entries.filter(F.col("previous_run").isNotNull()).select(
        "job_run_id", "symbol", F.col("texts").alias("new")
    )
    old = entries.filter(F.col("next_run").isNotNull()).select(
        F.col("next_run").alias("job_run_id"), "symbol", F.col("texts").alias("old")
    )
    changes = new.join(old, ["job_run_id", "symbol"], "full").filter(
        ~F.col("new").eqNullSafe(F.col("old"))
    )
    return changes.select(
        "job_run_id",
        "symbol",
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
        .alias("change"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in STOCK_VALUES
            for side in ("old", "new")
        ),
    )


def build_profile_versions(raw_profiles: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each company's `TRACKED_FIELDS`, with a validity interval per version."""
    accepted = screening.filter_accepted(
        decode_profiles(raw_profiles.filter(screening.is_http_ok()))
    )
    responses = accepted.select(
        "symbol",
        "job_run_id",
        "source_id",
        "fetched_at",
        F.struct(*TRACKED_FIELDS).alias("fields"),
    )
    ingestion_order = {
        "order": ["source_id"],
        "slice_by": F.struct("job_run_id", F.shiftright("source_id", 16)),
    }

    with_previous = with_running_aggregates(
        checkpoint(responses.distinct()),
        before={"previous": max_of(F.struct("job_run_id", "source_id", "fields"))},
        include_current=False,
        **ingestion_order,
    )
    changes = with_previous.filter(
        ~F.col("fields").eqNullSafe(F.col("previous.fields"))
    ).drop("previous")
    versions = with_running_aggregates(
        checkpoint(changes),
        before={"earlier": count_where(F.lit(True))},
        after={"next": min_of(F.struct("job_run_id", "source_id", "fetched_at"))},
        include_current=False,
        **ingestion_order,
    )
    return versions.select(
        "symbol",
        F.coalesce(F.col("earlier") + 1, F.lit(1)).cast("int").alias("version"),
        "job_run_id",
        "fields.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
    )
