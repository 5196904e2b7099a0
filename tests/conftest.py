import os
import tempfile

import pytest

# The day that the stored tables and their reference results are for.
os.environ.update(SOUK_AS_OF="2026-06-15 12:00:00", SOUK_ACCRUAL_START="2026-03-01", SOUK_ACCRUAL_END="2026-06-30")

from souk.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"
