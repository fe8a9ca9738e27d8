import os
import tempfile

import pytest

from evfleet.session import build_session, use_checkpoint_root


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    # Small tables with nulls, repeated rows and repeated keys.
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    use_checkpoint_root(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
