import os
import tempfile

import pytest

from roadlens.session import build_session, ensure_checkpoint_dir

# Folder holding the sf0.001, sf0.01 and sf0.1 tables (and the odd copy).
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="roadlens-test-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="roadlens-case-", dir="/tmp")
