import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from foldwise.session import build_session
    s = build_session("local[4]", 4, app_name="foldwise-tests", extra={"spark.driver.memory": "6g"})
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="foldwise-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(DATA, "odd")
    return path if os.path.isdir(path) else os.path.join(DATA, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="foldwise-test-")
