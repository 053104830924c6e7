import os
import tempfile

import pytest

from vaani.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "vaani-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vaani-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
