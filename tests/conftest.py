"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from hypothesis import settings

from itemflow import build_session
from itemflow.plans.keyed_log import MIN_HOT_ROWS_SETTING
from tests.awkward_data import generate_edge_case_tables, write_data_folder
from tests.frames import configured

settings.register_profile(
    "spark", max_examples=6, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold so that small test logs exercise skew handling."""
    with configured(spark, {MIN_HOT_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small results span multiple partitions and files."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
