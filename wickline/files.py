"""File utilities that use the Hadoop FileSystem API to support any path Spark can read."""

import re
from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=256)
def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop (FileSystem, Path) pair for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(jvm_path)
    )
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(
        f",{joined_paths}".split(f",{qualified(spark, folder).rstrip('/')}/")[1:]
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, jvm_path = hadoop_path(spark, folder)
    return fs.getContentSummary(jvm_path).getLength()


@lru_cache(maxsize=256)
def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def as_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads `path` literally instead of as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
