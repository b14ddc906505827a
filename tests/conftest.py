import os
from pathlib import Path

import pytest

from kerbline.session import build_session
from kerbline.sources.store import Store
from tests.odd_city import make_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to catch code that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city(data_root) -> str:
    """Return the path to a sample dataset with about 20,000 requests."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_city(tmp_path_factory) -> str:
    """Write the edge-case dataset and return its path."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd_city"), **make_edge_case_tables()
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the store"))
