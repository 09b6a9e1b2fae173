from __future__ import annotations

import os

import pytest

from tallycast.session import get_session
from tallycast.sources.inputs import Inputs
from tests.awkward_tables import write_edge_case_tables
from tests.support import SqlResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def strict(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_sql(sample_folder) -> SqlResults:
    return SqlResults(sample_folder)


@pytest.fixture(scope="session")
def awkward_sql(awkward_folder) -> SqlResults:
    return SqlResults(awkward_folder)


@pytest.fixture
def awkward(spark, awkward_folder) -> Inputs:
    return Inputs(spark, awkward_folder)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
