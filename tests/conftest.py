import os
import tempfile

import pytest

from keyflow.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="keyflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_DIR}/odd"
