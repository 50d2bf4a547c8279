import os

import pytest

from salesmart.session import checkpoint_root, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="salesmart-tests")
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sample feeds (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    """Copy of the feeds with NULLs, repeated rows and repeated keys, when present."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample next to the scale factors")
    return path


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
