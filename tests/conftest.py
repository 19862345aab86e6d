from __future__ import annotations

import pytest

from lotwise import Warehouse
from lotwise.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import sample_folder, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with a midnight DST transition to expose unintended time zone conversions.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # Small Arrow batches force vectorised code to carry state across batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("lotwise-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def not_adaptive(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable size-based broadcast joins, as if every table were too large to broadcast."""
    monkeypatch.setattr("lotwise.plans.joins.BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the rows-per-task target so that a few thousand rows need multiple tasks."""
    monkeypatch.setattr("lotwise.plans.sizing.ROWS_PER_TASK", 900)
