import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    base = tempfile.mkdtemp(prefix="perkspark-tests-")
    from perkspark.session import build_session

    s = build_session("local[4]", app_name="perkspark-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": base, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
