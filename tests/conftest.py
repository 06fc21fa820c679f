import os
import uuid
from pathlib import Path

import pytest

from fareloom.session import build_session, overridden
from fareloom.sources.database import SETTINGS_PREFIX, Database
from tests.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_data():
    """Return the path to a dataset with about ten thousand visits."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    """Return the path to a dataset ten times the size of `shop_data`, for models that need more data to perform well."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Return the path to a small dataset in which nearly every row is an edge case."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def database(spark):
    """Yield an empty embedded database, with its JDBC URL set in the session config."""
    with overridden(
        spark,
        {f"{SETTINGS_PREFIX}url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"},
    ):
        yield Database.of_session(spark)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions as they do in a large table."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def _test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
