import pytest

from routeloom.session import get_local_session
from tests.support import NO_BROADCASTS, get_data_folder, settings


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR whose tables the tests read",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            # The tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return get_data_folder(request.config.getoption("--scale"))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to simulate full-scale tables that are too large to broadcast."""
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def shared_dir(spark, tmp_path):
    """Yield a per-test shared storage directory for inspecting the files a job leaves behind."""
    folder = tmp_path / "shared"
    folder.mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(folder)}):
            yield folder


@pytest.fixture
def table(request) -> str:
    """Return a catalog table name unique to the current test."""
    return "".join(
        char if char.isalnum() else "_" for char in request.node.name.lower()
    )[:100]
