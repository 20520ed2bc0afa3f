import os
from pathlib import Path

import pytest

from tests.odd_data import write_empty_data, write_edge_case_data
from tillbook.session import get_session, setting
from tillbook.workspace import BROADCAST_LIMIT_CONF_KEY


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, Path]:
    """Return the directories of the smallest sample, edge-case and empty datasets, keyed by name."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_data(edge_case_dir)
    write_empty_data(empty_dir)
    return {"sample": data_root / "sf0.001", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "broadcast":
        yield
        return
    with setting(spark, BROADCAST_LIMIT_CONF_KEY, 0), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        yield
