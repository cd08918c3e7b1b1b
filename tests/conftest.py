import os
import tempfile
from pathlib import Path

import pytest

from rulecast.session import local_session

from .compare import duck_connection


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    s = local_session("local[*]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def duck():
    conns = {}

    def get(base: str):
        if base not in conns:
            conns[base] = duck_connection(base)
        return conns[base]

    return get


@pytest.fixture()
def scratch():
    """A fresh folder per test; never a shared path."""
    return tempfile.mkdtemp(prefix="rulecast-test-")
