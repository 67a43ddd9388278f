import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from wardstar.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=4, app="wardstar-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardstar-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
