import os
import tempfile

import pytest
from lograft.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("lograft-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
