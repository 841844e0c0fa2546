"""Atomic upserts on plain Parquet, which has no MERGE.

Every write goes to a new versioned directory and is committed once its `_SUCCESS` marker exists:

    stage/candles/00000001-snapshot-/period=235/         full snapshot; candles are partitioned by 12-week period
    stage/candles/00000002-changes-batch-7/is_new=true/  subsequent inserts (is_new=true) or upserts (is_new=false)

Write cost therefore scales with the number of changed rows, readers never see a partial write, and no files
are ever overwritten or deleted. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wickline import files
from wickline.functions.calendar import SLICE_DAYS, time_slice
from wickline.operators.footprint import Footprint
from wickline.operators.joins import fits_broadcast
from wickline.operators.sparse import BloomFilter
from wickline.schemas import LONG, TableSpec, struct
from wickline.session import default_settings, create_local_dataframe

# The version that wrote a row, and the version that last changed its data (ignoring the metadata in `spec.notes`).
VERSION, CHANGED_IN = "_version", "_changed_in"

PERIOD_SLICES = 3

# Compact once the active commits exceed COMPACT_AFTER and changes make up at least SNAPSHOT_SHARE of the table size.
COMPACT_AFTER = 16
SNAPSHOT_SHARE = 0.1

# Approximate size of one candle in a change file.
_STORED_ROW_BYTES = 24

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_FOLDER_NAME = re.compile(rf"(\d{{8}})-({_SNAPSHOT}|{_CHANGES})-([\w-]*)")
_MARKER = "_SUCCESS"
_INSERTED = "is_new=true"
_REPLACED = "is_new=false"

_WRITE_SETTINGS = {
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping for time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task sorts its input, and candles take about ten times as much space in a sort as on disk.
    "spark.sql.files.maxPartitionBytes": "32m",
}


@dataclass(frozen=True)
class Commit:
    """A committed write. `added` is its directory of new keys, and `replacing` holds keys that may already exist."""

    version: int
    is_snapshot: bool
    label: str
    folder: str
    added: str | None
    replacing: str | None


class Table:
    """A versioned table with a primary key, stored at `path`. `on_commit` is called after each write.

    A write may have a `label`, an idempotency key for a unit of work such as a delivery or a micro-batch.
    Each label is committed at most once, so the work is safe to retry after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._on_commit = on_commit
        column_types = {field.name: field.dataType for field in spec.schema}
        self.file_schema = struct(
            **column_types, **spec.notes, **{VERSION: LONG, CHANGED_IN: LONG}
        )
        self._seen: dict[str, Commit | None] = {}
        self._files = lru_cache(maxsize=8)(self._list_files)
        self._bytes_in = cache(partial(files.size_in_bytes, spark))

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Commits are immutable, so their metadata is cached."""
        known = {
            name: self._seen.get(name) or self._inspect(name)
            for name in files.list_names(self.spark, self.path)
        }
        self._seen = known
        return [commit for commit in known.values() if commit]

    def live(self, before: str = "") -> list[Commit]:
        """Return the active commits: the latest snapshot and subsequent changes, excluding empty commits.

        If `before` is set, only commits preceding the one with that label are considered.
        """
        commits = list(
            takewhile(
                lambda commit: not before or commit.label != before, self.commits()
            )
        )
        start = max(
            (index for index, commit in enumerate(commits) if commit.is_snapshot),
            default=0,
        )
        return [
            commit for commit in commits[start:] if commit.added or commit.replacing
        ]

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist."""
        return max((commit.version for commit in self.commits()), default=0)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and any(commit.label == label for commit in self.commits())

    def read(
        self,
        *,
        within: Footprint | None = None,
        before: str = "",
        versions: bool = False,
    ) -> DataFrame:
        """Read the current table, or its state before the commit labelled `before` if that commit exists.

        `within` prunes period partitions and filters rows before deduplication. `versions` includes the metadata
        columns (`spec.notes`, `_version` and `_changed_in`). Later writes do not affect the result.
        """
        df = self._merged(self.live(before), within)
        return df if versions else df.select(*self.spec.columns)

    def read_for_refresh(self, after_version: int, within: Footprint) -> DataFrame:
        """Read with metadata columns, allowing a stale run and notes for rows unchanged since `after_version`.

        Most updates only record that a row was redelivered. Skipping them leaves far fewer keys to join.
        """
        commits = self.live()
        is_oldest = F.col(VERSION).isin([commit.version for commit in commits[:1]])
        is_relevant = (
            is_oldest
            | (F.col(CHANGED_IN) == F.col(VERSION))
            | (F.col(CHANGED_IN) > after_version)
        )
        return self._merged(commits, within, is_relevant)

    def stored_rows(self, within: Footprint | None = None) -> int:
        """Count the rows in the files that `read` scans, including superseded rows, without reading any columns."""
        commits = self.live()
        return self._scan(commits, within).count() if commits else 0

    def stored_keys(self, within: Footprint | None = None) -> DataFrame:
        """Return the keys of the rows counted by `stored_rows`. Unlike `read`, this requires no join."""
        return self._scan(self.live(), within).select(*self.spec.key)

    def replaced_keys_filter(self, commits: Sequence[Commit]) -> BloomFilter | None:
        """Return a Bloom filter that avoids a shuffle on read if the updated candle keys are too large to broadcast."""
        size = (
            sum(self._bytes_in(c.replacing) for c in commits[1:] if c.replacing)
            if self.spec.by_period
            else 0
        )
        if not size or fits_broadcast(self.spark, size):
            return None
        return BloomFilter(self.spec.key, size // _STORED_ROW_BYTES)

    def changed_keys(self, after_version: int) -> DataFrame:
        """Return the keys changed after `after_version`, possibly with duplicates. Older files are not scanned."""
        df = self._scan(
            [commit for commit in self.live() if commit.version > after_version]
        )
        return df.filter(F.col(CHANGED_IN) > after_version).select(*self.spec.key)

    def slices(self) -> list[int]:
        """Return the time slices of a candle table's non-empty periods without scanning the snapshot files."""
        return self._slices(
            self._scan(self.live()[1:]).select(_period("ts")).distinct().collect()
        )

    def last_slice(self) -> int:
        """Return the latest time slice in `slices`, or 0 if there are none."""
        latest_period_rows = (
            self._scan(self.live()[1:])
            .orderBy(F.desc("ts"))
            .select(_period("ts"))
            .take(1)
        )
        return max(self._slices(latest_period_rows), default=0)

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populating it with `df`."""
        if not self.commits():
            self._write(df, _SNAPSHOT)

    def clear(self) -> None:
        """Truncate the table by committing an empty snapshot."""
        if self.live():
            self._write(None, _SNAPSHOT)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table contents with `df`."""
        if not self.has(label):
            self._write(df, _SNAPSHOT, label)

    def upsert(self, df: DataFrame | None, label: str = "") -> None:
        """Upsert `df`, which must have unique keys. If there are no rows, only the label is recorded.

        An optional `is_new` column flags keys known to be absent from the table. Readers append those rows
        without a join, so only actual updates need to be joined against the rest of the table.
        A row with a non-null `_changed_in` keeps that value and is not treated as changed.
        """
        if self.has(label):
            return
        if len(active_commits := self.live()) > COMPACT_AFTER:
            sizes = [
                files.size_in_bytes(self.spark, commit.folder)
                for commit in active_commits
            ]
            if sum(sizes[1:]) >= SNAPSHOT_SHARE * sum(sizes):
                self.compact()
        self._write(df, _CHANGES if active_commits else _SNAPSHOT, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df`, whose keys must not already exist in the table."""
        self.upsert(df.withColumn("is_new", F.lit(True)), label)

    def compact(self) -> None:
        """Merge the latest snapshot and subsequent changes into a new snapshot."""
        if any(not commit.is_snapshot for commit in self.live()):
            self._write(self.read(versions=True), _SNAPSHOT)

    def superseded(self) -> list[Commit]:
        """Return the commits that new readers no longer need. The last labelled commit is retained for restarts."""
        commits = self.commits()
        retained = {
            *self.live(),
            *commits[-1:],
            *[commit for commit in commits if commit.label][-1:],
        }
        return [commit for commit in commits if commit not in retained]

    def _slices(self, changed_periods: list[Row]) -> list[int]:
        names = [
            name
            for snapshot in self.live()[:1]
            for name in files.list_names(self.spark, snapshot.folder)
        ]
        periods = {
            int(name.removeprefix("period="))
            for name in names
            if name.startswith("period=")
        }
        periods.update(period for (period,) in changed_periods)
        return [
            period * PERIOD_SLICES + offset
            for period in sorted(periods)
            for offset in range(PERIOD_SLICES)
        ]

    def _write(self, df: DataFrame | None, kind: str, label: str = "") -> None:
        folder_matches = map(
            _FOLDER_NAME.fullmatch, files.list_names(self.spark, self.path)
        )
        version = 1 + max(
            (int(match[1]) for match in folder_matches if match), default=0
        )
        if not _FOLDER_NAME.fullmatch(name := f"{version:08d}-{kind}-{label}"):
            raise ValueError(f"a label must be usable in a folder name: {label!r}")

        if df is None:
            files.write_text(
                self.spark, f"{self.path}/{name}/{_MARKER}", self.spec.schema.json()
            )
        else:
            partition_cols = (
                ["is_new"]
                if kind == _CHANGES
                else ["period"] if self.spec.by_period else []
            )
            output_df = self._laid_out(df, version, partition_cols)
            writer = output_df.write.partitionBy(*partition_cols).option(
                "compression", "zstd"
            )
            with default_settings(df.sparkSession, _WRITE_SETTINGS):
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
                ).parquet(f"{self.path}/{name}")
        self._on_commit()

    def _laid_out(
        self, df: DataFrame, version: int, partition_cols: list[str]
    ) -> DataFrame:
        """Cast `df` to the file schema, fill missing `spec.notes` columns with null, and sort for page skipping.

        Candles are sorted by symbol within each period, except that the few modified long after the period come last.
        """
        input_cols = set(df.columns)
        exprs = {
            name: f"`{name}`" if name in input_cols else "NULL"
            for name in (*self.spec.notes, CHANGED_IN)
        }
        exprs |= {
            VERSION: version,
            CHANGED_IN: f"coalesce({exprs[CHANGED_IN]}, {version})",
        }
        projection = [
            f"CAST({exprs.get(field.name, f'`{field.name}`')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.file_schema
        ]
        if "is_new" in partition_cols:
            projection.append("is_new" if "is_new" in input_cols else "false AS is_new")
        df = df.selectExpr(*projection)
        if not self.spec.by_period:
            return df
        revision_sort_cols = (
            [_period("modified") > F.col("period") + 1]
            if "modified" in self.spec.columns
            else []
        )
        sort_cols = dict.fromkeys([*partition_cols, "period"])
        df = df.withColumn("period", _period("ts")).sortWithinPartitions(
            *sort_cols, *revision_sort_cols, *self.spec.key
        )
        return df if "period" in partition_cols else df.drop("period")

    def _inspect(self, name: str) -> Commit | None:
        folder = f"{self.path}/{name}"
        match = _FOLDER_NAME.fullmatch(name)
        entries = files.list_names(self.spark, folder) if match else []
        if _MARKER not in entries:
            return None
        if match[2] == _SNAPSHOT:
            return Commit(
                int(match[1]),
                True,
                match[3],
                folder,
                folder if len(entries) > 1 else None,
                None,
            )
        added, replacing = (
            f"{folder}/{subdir}" if subdir in entries else None
            for subdir in (_INSERTED, _REPLACED)
        )
        return Commit(int(match[1]), False, match[3], folder, added, replacing)

    def _merged(
        self,
        commits: Sequence[Commit],
        within: Footprint | None,
        cond: Column | str = "true",
    ) -> DataFrame:
        df = (
            within.select(self._scan(commits, within))
            if within
            else self._scan(commits)
        ).filter(cond)
        if not (
            update_folders := [
                commit.replacing for commit in commits[1:] if commit.replacing
            ]
        ):
            return df
        updates_df = (
            self._files(*update_folders).filter(cond).select(*self.spec.key, VERSION)
        )
        if bloom_filter := self.replaced_keys_filter(commits):
            updates_df = within.select(updates_df) if within else updates_df
            latest_versions_df = updates_df.groupBy(*self.spec.key).agg(
                F.max(VERSION).alias("_newest")
            )
            if within and within.per_symbol is not None:
                # This small subset feeds a downstream join on the same key, which reuses this shuffle.
                joined_df = df.join(latest_versions_df, list(self.spec.key), "left")
            else:
                joined_df = bloom_filter.left_join(
                    df, latest_versions_df, bloom_filter.words(updates_df)
                )
            return joined_df.filter(f"_newest IS NULL OR {VERSION} >= _newest").select(
                *df.columns
            )

        updates_df = updates_df.toDF(*(f"_later_{name}" for name in updates_df.columns))
        key_condition = " AND ".join(
            f"`{name}` = `_later_{name}`" for name in self.spec.key
        )
        return df.join(
            updates_df,
            F.expr(f"{key_condition} AND {VERSION} < _later_{VERSION}"),
            "left_anti",
        )

    def _scan(
        self, commits: Sequence[Commit], within: Footprint | None = None
    ) -> DataFrame:
        folders = [
            folder
            for commit in commits
            for folder in (commit.added, commit.replacing)
            if folder
        ]
        if not folders:
            return create_local_dataframe(self.spark, [], self.file_schema)
        if not (self.spec.by_period and commits[0].is_snapshot):
            return self._files(*folders)
        base_df = self._files(folders[0])
        if within:
            periods = {
                slice_id // PERIOD_SLICES for slice_id in within.reached_slices()
            }
            base_df = base_df.filter(F.col("period").isin(sorted(periods)))
        return (
            base_df.drop("period").union(self._files(*folders[1:]))
            if folders[1:]
            else base_df.drop("period")
        )

    def _list_files(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self.file_schema).parquet(
            *map(files.as_glob, folders)
        )


def _period(timestamp_col: str) -> Column:
    return time_slice(timestamp_col, PERIOD_SLICES * SLICE_DAYS)
