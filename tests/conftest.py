import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tapefit.session import create_session
from tests.awkward_data import write_edge_case_tables
from tests.support import find_unscalable_steps, write_tables


def get_test_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    # Allow one retry per task to mimic cluster behaviour.
    session = create_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_data", "awkward_data"])
def data(request):
    """Run a test against both the generated sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def run_plans(monkeypatch):
    """Capture the physical plans of writes and `toArrow` calls, and fail on unscalable steps."""
    plans = []

    def patch_action(cls, method_name):
        action = getattr(cls, method_name)

        def capture_plan_and_run(instance, *args, **kwargs):
            df = instance if isinstance(instance, DataFrame) else instance._df
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, capture_plan_and_run)

    patch_action(DataFrameWriter, "parquet")
    patch_action(DataFrameWriter, "save")
    patch_action(DataFrame, "toArrow")
    yield plans
    assert [step for plan in plans for step in find_unscalable_steps(plan)] == []
