import os
import time

import pytest

from cubemill.cluster import session_builder
from cubemill.operators.joins import BROADCAST_LIMIT
from cubemill.warehouse import Warehouse

# Tests run thousands of tiny plans once each, so the optimising JIT compiler only adds overhead.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() converts timestamps to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", TEST_JVM_OPTIONS)
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "500")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def no_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT)
