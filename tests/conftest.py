import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(autouse=True)
def released_tables():
    """Tables that a test's jobs keep in memory are released after it, as all tests share one session."""
    from pyspark.sql import SparkSession

    yield
    session = SparkSession.getActiveSession()
    if session:
        session.catalog.clearCache()
