"""Explicit schemas and constraints for every table and payload. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
INSTANT = TimestampType()


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, nullable columns and the parent table of each foreign key.

    `notes` are metadata columns visible only to writers. If `by_period` is set, the table is partitioned by `ts`.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    parents: Mapping[str, "TableSpec"] = field(default_factory=dict)
    notes: Mapping[str, DataType] = field(default_factory=dict)
    by_period: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


CANDLE_KEY = ("symbol", "ts")
PRICES = ("open", "high", "low", "close")

AUDIT_TIMESTAMPS = {"created": INSTANT, "modified": INSTANT}
STOCK_VALUES = {"display_symbol": TEXT, "description": TEXT}
CANDLE_VALUES = dict.fromkeys((*PRICES, "volume"), FLOAT)
PROFILE_VALUES = {
    "country": TEXT,
    "currency": TEXT,
    "exchange": TEXT,
    "name": TEXT,
    "ticker": TEXT,
    "ipo": DATE,
    "market_capitalization": FLOAT,
    "shares_outstanding": FLOAT,
    "logo": TEXT,
    "phone": TEXT,
    "web_url": TEXT,
    "industry": TEXT,
}

# Payload schemas, using the data vendor's field names.

CANDLE_ARRAYS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}

LISTING_PAYLOAD = struct(symbol=TEXT, displaySymbol=TEXT, description=TEXT)
CANDLE_PAYLOAD = struct(
    t=ArrayType(LONG), **dict.fromkeys(CANDLE_ARRAYS.values(), ArrayType(FLOAT)), s=TEXT
)
PROFILE_PAYLOAD = struct(
    country=TEXT,
    currency=TEXT,
    exchange=TEXT,
    name=TEXT,
    ticker=TEXT,
    ipo=TEXT,
    marketCapitalization=FLOAT,
    shareOutstanding=FLOAT,
    logo=TEXT,
    phone=TEXT,
    weburl=TEXT,
    industry=TEXT,
)

# Ledger

JOB_DEFINITIONS = TableSpec(
    "job_definitions", struct(id=LONG, name=TEXT), key=("id",), also_unique=("name",)
)
JOB_RUNS = TableSpec(
    "job_runs",
    struct(id=LONG, job_definition_id=LONG, **AUDIT_TIMESTAMPS, success=BOOLEAN),
    key=("id",),
    optional=("job_definition_id", "success"),
    parents={"job_definition_id": JOB_DEFINITIONS},
)
LOAD_COUNTS = TableSpec(
    "load_counts",
    struct(
        job_run_id=LONG,
        target=TEXT,
        delivery=TEXT,
        rows_staged=LONG,
        rows_modified=LONG,
    ),
    key=("job_run_id", "target", "delivery"),
)
RECEIPTS = TableSpec(
    "receipts",
    struct(
        target=TEXT,
        source_id=LONG,
        digest=LONG,
        job_run_id=LONG,
        symbol=TEXT,
        accepted=BOOLEAN,
    ),
    key=("target", "source_id", "digest"),
    optional=("job_run_id", "symbol"),
)
RUN_HIGH_WATER_MARKS = TableSpec(
    "run_marks",
    struct(
        symbol=TEXT, slice=INT, marks=ArrayType(struct(job_run_id=LONG, ts=INSTANT))
    ),
    key=("symbol", "slice"),
)
REPAIR_COUNTS = TableSpec(
    "repair_counts",
    struct(job_run_id=LONG, inserted=LONG, updated=LONG, deleted=LONG),
    key=("job_run_id",),
)
REFRESH_COUNTS = TableSpec(
    "refresh_counts",
    struct(candles_version=LONG, symbol=TEXT, rows_affected=LONG, rows_modified=LONG),
    key=("candles_version", "symbol"),
)

# Stage tables. Each row tracks its latest fetched version, its latest version from the update feed,
# and the id of the input row that last changed its values.

FETCHED = "_fetched"
FED = "_fed"
SOURCE = "_source_id"
_INPUT_VERSION = struct(job_run_id=LONG, source_id=LONG)
_LINEAGE_COLUMNS = {FETCHED: _INPUT_VERSION, SOURCE: LONG}

STOCKS = TableSpec(
    "stage_stocks",
    struct(symbol=TEXT, job_run_id=LONG, **STOCK_VALUES, **AUDIT_TIMESTAMPS),
    key=("symbol",),
    optional=("job_run_id",),
    parents={"job_run_id": JOB_RUNS},
    notes=_LINEAGE_COLUMNS,
)
_STOCK_AND_RUN_FOREIGN_KEYS = {"symbol": STOCKS, "job_run_id": JOB_RUNS}
PROFILES = TableSpec(
    "stage_profiles",
    struct(symbol=TEXT, job_run_id=LONG, **PROFILE_VALUES, **AUDIT_TIMESTAMPS),
    key=("symbol",),
    optional=("job_run_id", "ipo"),
    parents=_STOCK_AND_RUN_FOREIGN_KEYS,
    notes=_LINEAGE_COLUMNS,
)
CANDLES = TableSpec(
    "stage_candles",
    struct(
        symbol=TEXT, ts=INSTANT, job_run_id=LONG, **CANDLE_VALUES, **AUDIT_TIMESTAMPS
    ),
    key=CANDLE_KEY,
    optional=("job_run_id", *CANDLE_VALUES),
    parents=_STOCK_AND_RUN_FOREIGN_KEYS,
    notes=_LINEAGE_COLUMNS | {FED: _INPUT_VERSION},
    by_period=True,
)
CANDLES_52WK = TableSpec(
    "stage_candles_52wk",
    struct(
        symbol=TEXT,
        ts=INSTANT,
        job_run_id=LONG,
        high_52wk=FLOAT,
        low_52wk=FLOAT,
        volume_52wk_avg=FLOAT,
        **CANDLE_VALUES,
        **AUDIT_TIMESTAMPS,
        timestamp_52wk_count=INT,
    ),
    key=CANDLE_KEY,
    optional=("job_run_id", "high_52wk", "low_52wk", "volume_52wk_avg", *CANDLE_VALUES),
    parents={"symbol": STOCKS},
    by_period=True,
)

# The candle and 52-week tables of a legacy warehouse.
LEGACY_CANDLES = replace(CANDLES, name="legacy_candles")
LEGACY_CANDLES_52WK = replace(CANDLES_52WK, name="legacy_candles_52wk")
LEGACY_TABLES = (LEGACY_CANDLES, LEGACY_CANDLES_52WK)

STAGE_TABLES = (STOCKS, PROFILES, CANDLES)
STORED_TABLES = (JOB_DEFINITIONS, JOB_RUNS, *STAGE_TABLES)

# Input tables. Delivery is at-least-once, so keys may repeat; rows with the same key are duplicates.

RAW_LISTINGS = TableSpec(
    "raw_listings",
    struct(entry_id=LONG, job_run_id=LONG, fetched_at=INSTANT, payload=TEXT),
    key=("entry_id",),
    optional=("payload",),
    parents={"job_run_id": JOB_RUNS},
)
RAW_CANDLES = TableSpec(
    "raw_candles",
    struct(
        response_id=LONG,
        job_run_id=LONG,
        symbol=TEXT,
        from_epoch=LONG,
        to_epoch=LONG,
        fetched_at=INSTANT,
        http_status=INT,
        payload=TEXT,
    ),
    key=("response_id",),
    optional=("http_status", "payload"),
    parents=_STOCK_AND_RUN_FOREIGN_KEYS,
)
RAW_PROFILES = TableSpec(
    "raw_profiles",
    struct(
        response_id=LONG,
        job_run_id=LONG,
        symbol=TEXT,
        fetched_at=INSTANT,
        http_status=INT,
        payload=TEXT,
    ),
    key=("response_id",),
    optional=("http_status", "payload"),
    parents=_STOCK_AND_RUN_FOREIGN_KEYS,
)
CANDLE_UPDATES = TableSpec(
    "candle_updates",
    struct(
        update_id=LONG,
        job_run_id=LONG,
        received_at=INSTANT,
        symbol=TEXT,
        ts=INSTANT,
        **CANDLE_VALUES,
    ),
    key=("update_id",),
    optional=("job_run_id", *CANDLE_VALUES),
    parents=_STOCK_AND_RUN_FOREIGN_KEYS,
)

INCOMING_TABLES = (RAW_LISTINGS, RAW_PROFILES, RAW_CANDLES, CANDLE_UPDATES)

# Landing and quarantine tables. source_id is the id assigned to the row at ingestion.

LANDED = TableSpec(
    "landed",
    struct(source_id=LONG, job_run_id=LONG, symbol=TEXT, payload=TEXT),
    key=("source_id",),
)
LANDED_CANDLES = TableSpec(
    "landed_candles",
    struct(
        source_id=LONG,
        job_run_id=LONG,
        symbol=TEXT,
        from_epoch=LONG,
        to_epoch=LONG,
        payload=TEXT,
    ),
    key=("source_id",),
)
CANDLE_REQUESTS = TableSpec(
    "candle_requests",
    struct(
        job_run_id=LONG,
        symbol=TEXT,
        resolution=TEXT,
        latest_ts=INSTANT,
        from_epoch=LONG,
        to_epoch=LONG,
        swapped=BOOLEAN,
    ),
    key=("job_run_id", "symbol"),
    optional=("latest_ts",),
)
REJECTS = TableSpec(
    "rejects",
    struct(source_id=LONG, job_run_id=LONG, symbol=TEXT, reason=TEXT, payload=TEXT),
    key=("source_id",),
    optional=("symbol", "payload"),
)
REJECTED_CANDLES = TableSpec(
    "rejected_candles",
    StructType([*REJECTS.schema, *struct(from_epoch=LONG, to_epoch=LONG, line=TEXT)]),
    key=("source_id",),
    optional=("symbol", "payload", "from_epoch", "to_epoch", "line"),
)
