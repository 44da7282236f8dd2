import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from tidepool.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=8, app_name="tidepool-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="tidepool-ckpt-"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_root():
    return f"{data_root()}/odd"
