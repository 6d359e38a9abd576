import pytest

from fieldclock.session import build_session
from fieldclock.sources import workspace
from tests.awkward_tables import make_edge_case_rows
from tests.support import session_settings, get_test_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    # The test data starts on a daylight saving transition in this time zone, which must not affect any result.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs stay distributed like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=[workspace.MAX_SUMMARY_ROWS, 1], ids=["small", "large"])
def either_summary_size(request, monkeypatch):
    """Run a test with the default row limit, then with summaries treated as too large to inline or broadcast."""
    monkeypatch.setattr(workspace, "MAX_SUMMARY_ROWS", request.param)


@pytest.fixture(scope="session")
def supplied() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
