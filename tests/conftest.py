import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a large UTC offset to expose time zone dependencies.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Provide the standard dataset and a copy with extra nulls, duplicate rows and duplicate keys."""
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no odd folder")
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows by table name to a new directory. Other tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), rows)


@pytest.fixture
def store_path(tmp_path) -> str:
    return str(tmp_path / "store")
