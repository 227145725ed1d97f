import logging
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from areascore.runtime.session import get_session, session_settings
from tests.datasets import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, NO_SYMLINK_FS_URI


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.hadoop.fs.viewfs.mounttable.store.link./local": "file:///",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["usual", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with the default thresholds and with thresholds that force large-data plans."""
    if request.param == "large":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(params=["", NO_SYMLINK_FS_URI], ids=["mounted", "remote"])
def storage(request: pytest.FixtureRequest) -> str:
    """Return a prefix for local paths so a test runs on both mounted and remote file systems."""
    return request.param


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def reported(caplog: pytest.LogCaptureFixture) -> Callable[[str], list[dict]]:
    """Return a function that gets the job metrics logged under a given topic."""
    caplog.set_level(logging.INFO, logger="areascore")

    def get_metrics(topic: str) -> list[dict]:
        return [
            record.figures
            for record in caplog.records
            if getattr(record, "topic", None) == topic
        ]

    return get_metrics
