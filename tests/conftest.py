import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

DATA = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one scale of the test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return f"{DATA}/{name}"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("vellum-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vellum-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="vellum-test-")
