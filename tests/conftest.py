import os
from pathlib import Path

import pytest

from bailwatch.session import build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="bailwatch-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    path = data_root / "odd"
    if not path.is_dir():
        pytest.skip("no odd-rows table set next to the scale folders")
    return str(path)
