import os

import pytest

from signalmine.operators import baselines, skew, subsets
from signalmine.session import build_session
from tests.made_up_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def salting_spark(spark):
    """Yield a session in which small tables exercise the code paths for large, skewed data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 20)
        patch.setattr(subsets, "ROWS_PER_SHARE", 20)
        patch.setattr(baselines, "ROWS_PER_TILE", 100)
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Hadoop configuration for the duration of a test."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_values = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_values.setdefault(name, hadoop_conf.get(name))
            hadoop_conf.set(name, value)

    yield apply_settings
    for name, value in original_values.items():
        if value is None:
            hadoop_conf.unset(name)
        else:
            hadoop_conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"priors": make_edge_case_tables()["priors"]}
    )
