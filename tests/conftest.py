import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(DATA, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ticklake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # A zone with daylight saving, so that any leak of the session zone shows.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="ticklake-test-")
