import os

import pytest

from cartlens.operators.ordering import SLICE_ROWS_SETTING
from cartlens.session import build_session
from tests.awkward import write_edge_case_source
from tests.support import settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cartlens tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a zone far from UTC with daylight saving to verify that results don't depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A small edge-case dataset with ties, duplicates, nulls, malformed values and hot keys."""
    return write_edge_case_source(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A dataset whose tables are all empty."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Treat every group of more than seven rows as too large for one task."""
    with settings(spark, {SLICE_ROWS_SETTING: "7"}):
        yield
