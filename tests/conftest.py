import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import awkward
from wickline.session import create_session

pytest.register_assert_rewrite("tests.comparison")

# The suite runs thousands of short jobs, which are faster without the optimising JIT compiler and concurrent GC.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn512m -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a DST time zone and small Arrow batches to expose hidden assumptions about either."""
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"))
