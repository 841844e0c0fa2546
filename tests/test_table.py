from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import make_dataframe, collect_sorted_rows
from wickline.schemas import LONG, TEXT, TableSpec, struct
from wickline.warehouse import table as table_module
from wickline.warehouse.table import Table

NOTES_SPEC = TableSpec("notes", struct(id=LONG, text=TEXT), key=("id",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [1] {name}"), NOTES_SPEC)


@pytest.fixture
def notes(spark):
    return lambda *pairs: make_dataframe(
        spark, NOTES_SPEC, [{"id": key, "text": text} for key, text in pairs]
    )


def test_missing_table_reads_as_empty_and_is_created_once(table, notes):
    assert (
        table.read().dtypes == [("id", "bigint"), ("text", "string")]
        and table.read().isEmpty()
    )
    table.create(notes((1, "a")))
    table.create(notes((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_upsert_keeps_latest_row_per_key_with_snapshot_isolation(table, notes):
    table.create(notes((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.upsert(notes((2, "c"), (3, "d")).withColumn("is_new", F.col("id") == 3))
    table.upsert(notes((3, None), (4, "e")))
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, "c"),
        (3, None),
        (4, "e"),
    ]
    assert collect_sorted_rows(table.changed_keys(after_version=2)) == [(3,), (4,)]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]


def test_upsert_is_idempotent_per_commit_label(table, notes):
    table.upsert(notes((1, "a")), "batch-10")
    table.upsert(notes((1, "b")), "batch-1")
    table.upsert(notes((1, "c")), "batch-1")
    assert collect_sorted_rows(table.read()) == [(1, "b")]
    assert collect_sorted_rows(table.read(before="batch-1")) == [(1, "a")]


def test_failed_or_uncommitted_writes_are_not_visible(table, notes):
    table.create(notes((1, "a")))
    failing_df = notes((1, "b"), (2, "c")).withColumn(
        "text", F.when(F.col("id") == 2, F.raise_error("no luck"))
    )
    with pytest.raises(Exception, match="no luck"):
        table.upsert(failing_df, "run-1")
    writer_without_marker = notes((1, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{table.path}/00000007-snapshot-run-1")
    assert collect_sorted_rows(table.read()) == [(1, "a")]

    table.upsert(notes((1, "b")), "run-1")
    assert collect_sorted_rows(table.read()) == [(1, "b")] and table.version() == 8


def test_compaction_preserves_rows_versions_and_superseded_commits(
    table, notes, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    table.create(notes((0, "first")))
    for key in range(1, 4):
        table.upsert(notes((key, "added")))
    assert [commit.is_snapshot for commit in table.commits()] == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert collect_sorted_rows(table.read(), "id") == [(0,), (1,), (2,), (3,)]
    assert collect_sorted_rows(table.changed_keys(after_version=2)) == [(2,), (3,)]
    assert [commit.version for commit in table.superseded()] == [1, 2, 3]
    assert len(list(Path(table.path).iterdir())) == 5


def test_small_upserts_do_not_rewrite_large_table(spark, table, notes, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 3)
    table.create(spark.range(10_000).selectExpr("id", "sha1(string(id)) AS text"))
    table.append(notes((-1, "added"), (-2, "added")))
    for text in "abcde":
        table.upsert(notes((-1, text), (ord(text), text)))
    assert [commit.version for commit in table.commits() if commit.is_snapshot] == [
        1
    ] and not table.superseded()
    expected_changes = [
        (-2, "added"),
        (-1, "e"),
        *((ord(text), text) for text in "abcde"),
    ]
    assert (
        collect_sorted_rows(table.read().filter("length(text) < 40"))
        == expected_changes
    )
    assert collect_sorted_rows(table.changed_keys(after_version=5).distinct()) == [
        (-1,),
        (ord("d"),),
        (ord("e"),),
    ]
    assert table.read().count() == 10_002


def test_write_leaves_session_config_unchanged(spark, table, notes):
    original_conf = spark.conf.getAll
    table.create(notes((1, "a")))
    assert spark.conf.getAll == original_conf


def test_rejects_path_traversal_in_commit_label(table, notes):
    with pytest.raises(ValueError, match="folder name"):
        table.upsert(notes((1, "a")), "../elsewhere")
