"""Warehouse report views, registered in a dedicated namespace of the session catalog.

The views are visible to all sessions in this application, and to other applications that share a metastore.
Committed data is immutable, so each write is registered once as an external table whose cache cannot go stale.
A view is refreshed by atomically replacing its definition with one that references the current commits.
"""

import hashlib
import threading

from pyspark.sql import SparkSession

from wickline import files
from wickline.functions.calendar import DAY_SECONDS, SLICE_DAYS, YEAR_DAYS
from wickline.operators.partitions import task_count
from wickline.operators.sparse import BloomFilter
from wickline.warehouse.table import VERSION, Table

CALCULATED_52WK = "calculate_candles_52wk"

# SQL version of the sliced trailing windows in `operators.windows`. Each window combines a prefix of the candle's own
# slice, a pre-aggregate of the slices in between, and a suffix of the slice 52 weeks back, whose rows are replicated
# forward. Slices 52 weeks apart share a partition key (`lane`), so replication follows the only shuffle of the candles.
CALCULATED_52WK_SQL = """
WITH sliced AS (
    SELECT *, floor(unix_seconds(ts) / {slice_seconds}) AS slice FROM {candles}
), parts AS (
    SELECT symbol, slice, ts, open, high, low, close, volume, created, modified, NULL AS carry FROM sliced
    UNION ALL
    SELECT symbol, slice, NULL, NULL, max(max(high)) OVER carried, min(min(low)) OVER carried, NULL, NULL, NULL, NULL,
           named_struct('volume', sum(sum(volume)) OVER carried, 'volumes', sum(count(volume)) OVER carried,
                        'candles', sum(count(*)) OVER carried)
    FROM sliced GROUP BY symbol, slice
    WINDOW carried AS (PARTITION BY symbol ORDER BY slice RANGE BETWEEN {reach} - 1 PRECEDING AND 1 PRECEDING)
), laned AS (
    SELECT /*+ REPARTITION({tasks}symbol, lane) */ * EXCEPT (carry), pmod(slice, {reach}) AS lane,
           carry IS NULL AS is_candle, nvl(carry.volume, double(volume)) AS volume_sum,
           nvl(carry.volumes, bigint(volume IS NOT NULL)) AS volumes,
           nvl(carry.candles, bigint(carry IS NULL)) AS candles
    FROM parts
), heads AS (
    SELECT *, max(high) OVER head AS head_high, min(low) OVER head AS head_low,
           sum(nvl(volume_sum, 0)) OVER head AS head_volume, sum(volumes) OVER head AS head_volumes,
           sum(candles) OVER head AS head_candles
    FROM laned
    WINDOW head AS (PARTITION BY symbol, lane, slice ORDER BY ts ROWS UNBOUNDED PRECEDING)
), echoed AS (
    SELECT *, slice + step AS reached, step > 0 AS echo, pmod(unix_micros(ts), {slice_seconds} * 1000000L) AS place
    FROM heads LATERAL VIEW explode(array(0, {reach})) AS step
    WHERE is_candle
), folded AS (
    SELECT symbol, ts, open, high, low, close, volume, created, modified,
           greatest(head_high, max(if(echo, high, NULL)) OVER tail) AS high_52wk,
           least(head_low, min(if(echo, low, NULL)) OVER tail) AS low_52wk,
           try_divide(head_volume + sum(if(echo, nvl(volume_sum, 0), 0)) OVER tail,
                      head_volumes + sum(if(echo, volumes, 0)) OVER tail) AS volume_52wk_avg,
           head_candles + sum(bigint(echo)) OVER tail AS timestamp_52wk_count, echo
    FROM echoed
    WINDOW tail AS (PARTITION BY symbol, lane, reached ORDER BY place DESC, echo DESC ROWS UNBOUNDED PRECEDING)
)
SELECT * EXCEPT (echo) FROM folded WHERE NOT echo
"""

# SQL version of `BloomFilter.left_join`, used to select the current rows of a table with many superseded rows.
_FILTERED_SQL = """
WITH words AS (
    SELECT {by.word} AS _word, bit_or({by.bits}) AS _bits FROM ({later}) GROUP BY ALL
), newest AS (
    SELECT {key}, max(_version) AS _newest FROM ({later}) GROUP BY ALL
), probed AS (
    SELECT /*+ BROADCAST(words) */ * FROM ({stored}) AS stored LEFT JOIN words ON {by.word} = _word
)
SELECT {columns} FROM probed WHERE NOT ({by.may_match})
UNION ALL
SELECT {columns} FROM probed LEFT JOIN newest USING ({key})
WHERE {by.may_match} AND (_newest IS NULL OR _version >= _newest)
"""


class Reports:
    """Report views for the warehouse at `root`. The `namespace` is derived from that path to avoid collisions."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = files.qualified(spark, root)
        self.namespace = (
            f"report_{hashlib.sha256(self._root.encode()).hexdigest()[:16]}"
        )
        self._views: dict[str, str] = {}
        self._parts: set[str] | None = None
        self._lock = threading.Lock()

    def publish(self, name: str, table: Table) -> None:
        """Create or update a view of the table's current rows, excluding `job_run_id`."""
        part_paths, commits = {}, table.live()
        for commit in commits:
            for kind, path in (
                ("added", commit.added),
                ("replacing", commit.replacing),
            ):
                if path:
                    part_paths[f"_{name}_v{commit.version}_{kind}"] = path
        query = self._current_rows(
            table, list(part_paths), table.replaced_keys_filter(commits)
        )
        if self._views.get(name) == query:
            return

        registered = {
            part for part in self._registered_parts() if part.startswith(f"_{name}_v")
        }
        for part in part_paths.keys() - registered:
            self._register(part, part_paths[part], table)
        self._replace_view(name, query)
        for part in registered - part_paths.keys():
            # Dropping an external table removes only its catalog entry, not its data files.
            self._spark.sql(f"DROP TABLE IF EXISTS {self.namespace}.{part}")
            self._parts.discard(part)

    def publish_calculated(self, candles_view: str, table: Table) -> None:
        """Publish a view that computes 52-week statistics on read from `candles_view`, the view of `table`."""
        window_params = {
            "slice_seconds": SLICE_DAYS * DAY_SECONDS,
            "reach": YEAR_DAYS // SLICE_DAYS,
        }
        num_partitions = task_count(self._spark, table.stored_rows())
        query = CALCULATED_52WK_SQL.format(
            candles=f"{self.namespace}.{candles_view}",
            tasks=f"{num_partitions}, " if num_partitions else "",
            **window_params,
        )
        if self._views.get(CALCULATED_52WK) != query:
            self._replace_view(CALCULATED_52WK, query)

    def _registered_parts(self) -> set[str]:
        with self._lock:
            if self._parts is None:
                location = _quote_sql_string(f"{self._root}/report")
                self._spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {location}"
                )
                self._parts = {
                    row.tableName
                    for row in self._spark.sql(
                        f"SHOW TABLES IN {self.namespace}"
                    ).collect()
                }
            return set(self._parts)

    def _register(self, part: str, path: str, table: Table) -> None:
        location = _quote_sql_string(files.as_glob(files.qualified(self._spark, path)))
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.namespace}.{part} ({table.file_schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {location}"
        )
        self._parts.add(part)

    def _replace_view(self, name: str, query: str) -> None:
        """Create or alter a view. `CREATE OR REPLACE` would drop it first, making it briefly unavailable to readers."""
        view = f"{self.namespace}.{name}"
        exists = name in self._views or self._spark.catalog.tableExists(view)
        self._spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {view} AS {query}")
        self._views[name] = query

    def _current_rows(
        self, table: Table, parts: list[str], bloom_filter: BloomFilter | None
    ) -> str:
        view_fields = [
            field for field in table.spec.schema if field.name != "job_run_id"
        ]
        if not parts:
            null_columns = ", ".join(
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in view_fields
            )
            return f"SELECT {null_columns} WHERE false"

        def build_union_sql(names: list[str]) -> str:
            return " UNION ALL ".join(
                f"TABLE {self.namespace}.{name}" for name in names
            )

        columns = ", ".join(f"`{field.name}`" for field in view_fields)
        key_cols = [f"`{name}`" for name in table.spec.key]
        stored_sql = build_union_sql(parts)
        updates_sql = build_union_sql(
            [part for part in parts if part.endswith("replacing")]
        )
        if bloom_filter:
            return _FILTERED_SQL.format(
                columns=columns,
                stored=stored_sql,
                later=updates_sql,
                key=", ".join(key_cols),
                by=bloom_filter,
            )
        query = f"SELECT {columns} FROM ({stored_sql}) AS stored"
        if updates_sql:
            join_condition = " AND ".join(
                f"stored.{name} = later.{name}" for name in key_cols
            )
            query += f" ANTI JOIN ({updates_sql}) AS later ON {join_condition} AND stored.{VERSION} < later.{VERSION}"
        return query


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
