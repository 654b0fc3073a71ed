from __future__ import annotations

import os
from pathlib import Path

import pytest

from tabwright.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so small tables use the large-table code paths: salted joins and sliced groups."""
    with configured(spark, {BROADCAST_BYTES_KEY: "0", GROUP_ROWS_KEY: "4"}):
        yield
