import os
from pathlib import Path

import pytest

from repocensus.session import build_session
from tests import awkward
from tests.support import connect_duckdb, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "repocensus-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Use only the C1 JIT compiler, which is faster for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with unusual DST offsets.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the folder that contains the sample tables at each scale factor."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(folder)


@pytest.fixture(scope="session", params=["sample", "odd", "awkward", "empty"])
def data_dir(request, test_data, tmp_path_factory) -> str:
    """Return the folder of each dataset that every named query is tested against."""
    if request.param == "sample":
        return str(test_data / "sf0.01")
    if request.param == "odd":
        if not (test_data / "odd").is_dir():
            pytest.skip(
                "The sample with nulls and repeated keys is not in TEST_DATA_DIR"
            )
        return str(test_data / "odd")
    tables = awkward.tables(seed=1) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection
