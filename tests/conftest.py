import os
from pathlib import Path

import pytest

from docklens.session import build_session
from docklens.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to expose timezone-dependent code."""
    session = build_session(
        local_cores=8,
        settings={
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the JVM's C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _get_capture_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample capture: 50 stations over one month."""
    return _get_capture_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a capture with 10x the stations, for events too rare in the sample."""
    return _get_capture_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case capture with ties, nulls and boundary values, and return its path."""
    return write_edge_case_capture(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case captures."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
