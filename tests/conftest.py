from __future__ import annotations

import os
import tempfile

import pytest

from inspectra.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="inspectra-test-ckpt-")
    session = build_session(
        master="local[4]", app_name="inspectra-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints,
                    "spark.driver.memory": "4g",
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def data_dir_for():
    return lambda scale: os.path.join(data_root(), scale)
