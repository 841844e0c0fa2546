"""Company profile responses: one JSON object per requested symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.calendar import parse_iso_date
from wickline.functions.strict_json import with_parsed_json
from wickline.schemas import DATE, PROFILE_PAYLOAD, PROFILE_VALUES, TEXT
from wickline.sources import screening

# Column name to payload key, where the two differ.
_PAYLOAD_KEYS = {
    "market_capitalization": "marketCapitalization",
    "shares_outstanding": "shareOutstanding",
    "web_url": "weburl",
}


def decode_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Add the typed fields and reject `reason` row by row, and rename `response_id` to `source_id`.

    Missing strings default to '' and missing numbers to 0. The requested symbol is kept regardless of the
    payload's ticker. An unparseable IPO date becomes null and sets `ipo_unreadable`.
    """
    fields = {name: _field_or_default(name) for name in PROFILE_VALUES}
    is_ipo_invalid = (F.coalesce("document.ipo", F.lit("")) != "") & fields[
        "ipo"
    ].isNull()
    responses = with_parsed_json(
        raw_profiles.withColumnRenamed("response_id", "source_id"),
        "payload",
        PROFILE_PAYLOAD,
    )
    decoded = responses.withColumns(
        {
            **fields,
            "ipo_unreadable": is_ipo_invalid,
            "reason": screening.response_reject_reason(),
        }
    )
    return decoded.drop("document")


def validate_profiles(
    raw_profiles: DataFrame, listed_keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and decode profile responses, accepting at most one per run and symbol.

    If `listed_keys` is given, responses with no match in it are also rejected.
    """
    responses = decode_profiles(raw_profiles.dropDuplicates(["response_id"]))
    if listed_keys is not None:
        responses = screening.reject_unlisted(
            responses, listed_keys, skewed_like=raw_profiles
        )
    return screening.reject_superseded(responses, ["job_run_id", "symbol"])


def _field_or_default(name: str) -> Column:
    value = F.col("document")[_PAYLOAD_KEYS.get(name, name)]
    data_type = PROFILE_VALUES[name]
    if data_type == DATE:
        return parse_iso_date(value)
    return F.coalesce(value, F.lit("" if data_type == TEXT else 0).cast(data_type))
