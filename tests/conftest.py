import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from cargowatch.session import build_session

# Collected timestamps are rendered in the process's local zone; pin it to UTC
# so they compare with the UTC values the reference statements return.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="cargowatch-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cargowatch-test-ckpt-"))
    yield session


@pytest.fixture(scope="module", autouse=True)
def release_cached_frames():
    """Operators called directly leave it to their caller to release what they cached."""
    yield
    session = SparkSession.getActiveSession()
    if session is not None:
        session.catalog.clearCache()
