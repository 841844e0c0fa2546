"""Exchange listings: one JSON entry per symbol and run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.strict_json import with_parsed_json
from wickline.operators.upsert import get_latest_records
from wickline.schemas import LISTING_PAYLOAD, STOCK_VALUES
from wickline.sources import screening

_PAYLOAD_KEYS = {
    "symbol": "symbol",
    "display_symbol": "displaySymbol",
    "description": "description",
}


def decode_listings(raw_listings: DataFrame) -> DataFrame:
    """Add the parsed string fields and reject `reason` row by row, and rename `entry_id` to `source_id`.

    Missing fields default to ''. All three fields are null for a malformed entry.
    """
    document = F.col("document")
    fields = {
        name: F.when(document.isNotNull(), F.coalesce(document[key], F.lit("")))
        for name, key in _PAYLOAD_KEYS.items()
    }
    reason = F.when(document.isNull(), screening.MALFORMED).when(
        fields["symbol"] == "", screening.SYMBOL_MISSING
    )
    entries = with_parsed_json(
        raw_listings.withColumnRenamed("entry_id", "source_id"),
        "payload",
        LISTING_PAYLOAD,
    )
    return entries.withColumns({**fields, "reason": reason}).drop("document")


def validate_listings(raw_listings: DataFrame) -> DataFrame:
    """Deduplicate and decode listing entries, accepting exactly one per run and listed symbol."""
    entries = decode_listings(raw_listings.dropDuplicates(["entry_id"]))
    return screening.reject_superseded(entries, ["job_run_id", "symbol"])


def get_listings_per_run(raw_listings: DataFrame) -> DataFrame:
    """Return the latest valid listing entry for each run and symbol."""
    entries = screening.filter_accepted(decode_listings(raw_listings))
    key_columns = ["job_run_id", "symbol"]
    return get_latest_records(
        entries.select(*key_columns, "source_id", *STOCK_VALUES),
        key_columns,
        ["source_id"],
    )
