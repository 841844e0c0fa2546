"""Test that intermediate results are stored in a location accessible to every executor."""

from types import SimpleNamespace

import pytest

from wickline.scratch import checkpoint, materialize, new_scratch_path


def mock_cluster_session(conf):
    """Return a mock of a SparkSession running on a cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "work")
    second = new_scratch_path(session, "work")
    assert first.startswith("hdfs:///shared/work-") and first != second


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "work")


@pytest.mark.parametrize("keep", [checkpoint, materialize])
def test_materialized_rows_are_unaffected_by_source_changes(spark, tmp_path, keep):
    source = tmp_path / "numbers.txt"
    source.write_text("1")
    materialized_df = keep(spark.read.text(str(source)))
    source.write_text("2")
    assert materialized_df.first()["value"] == "1"
