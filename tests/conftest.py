import pytest

from stayreel.operators.joins import ROWS_PER_SALT_SETTING
from stayreel.session import build_session, temporary_settings
from stayreel.sources.workspace import CHECKPOINT_SETTING
from tests.awkward_data import build_edge_case_tables, write_dataset
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to a sample dataset large enough for measuring accuracy."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: disable auto-broadcast and AQE coalescing, and lower the salting threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        ROWS_PER_SALT_SETTING: "10",
    }
    with temporary_settings(spark, settings):
        yield
