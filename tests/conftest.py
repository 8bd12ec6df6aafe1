import functools
import os

import pyarrow.parquet as pq
import pytest

from stocktide.session import build_session
from tests import awkward
from tests.support import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving, to expose any time zone dependence."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session(local_cores=4, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def answer(spark):
    """Return a function that runs a query on a data directory and caches the result for the test session."""
    return functools.cache(lambda query, data_dir: query(spark, data_dir).toArrow())


@pytest.fixture(scope="session")
def sample(answer, sample_dir):
    """Return a function that gets a query's cached result on the sample tables."""
    return lambda query: answer(query, sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name in TABLES:
        pq.write_table(getattr(awkward, name)(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(getattr(awkward, name)().slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
