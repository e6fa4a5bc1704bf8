import os
import tempfile

import pytest

from shoplens.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session(
        "local[4]",
        app_name="shoplens-tests",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": f"{state}/checkpoints",
            "spark.sql.warehouse.dir": f"{state}/warehouse",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
