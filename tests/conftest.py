import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from ledgerlens.session import build_session
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", "ledgerlens-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(work, "checkpoints"),
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.driver.memory": "8g",
                                        "spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir(), "odd")) else os.path.join(data_dir(), "odd")
