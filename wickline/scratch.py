"""Checkpointing, materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickline.files import hadoop_path


def _get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="wickline-")
    sc.setCheckpointDir(temp_dir)
    _remove_at_exit(spark, temp_dir)
    return sc.getCheckpointDir()


def _remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark `temp_dir` for deletion on exit. Use only for a randomly named directory this application just created."""
    fs, path = hadoop_path(spark, temp_dir)
    fs.deleteOnExit(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a folder that does not exist yet, inside the one named by `spark.checkpoint.dir`."""
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint in the shared directory and return the checkpointed DataFrame."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_root(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Prefer this to `checkpoint` for large results and in loops.

    Parquet is compressed, supports column pruning and gives the optimizer accurate size statistics, whereas
    a checkpoint propagates its size estimate, which grows without bound in a loop. The output directory is
    created here and deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path)
    _remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
