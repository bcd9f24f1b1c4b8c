import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("brickyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


# Table folders under TEST_DATA_DIR to run against; "odd" is a small copy with nulls,
# repeated rows and repeated keys. TEST_SCALES=sf0.01,odd,sf0.1 adds the larger tables.
SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


@pytest.fixture(scope="session", params=SCALES)
def sf_dir(data_dir, request):
    return f"{data_dir}/{request.param}"
