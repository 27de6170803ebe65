import os

import pytest

from verdigrid.operators import skew
from verdigrid.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_data():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return sample_tables("sf0.01")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the skew and broadcast thresholds so small inputs exercise the hot-key code paths."""
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 9)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
