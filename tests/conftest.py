from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from riskloom.config import ModelConfig
from riskloom.models import trees
from riskloom.operators import cleaning, quantiles
from riskloom.session import create_session
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of short stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture
def session_setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def outcomes_by_test():
    return {}


@pytest.fixture
def side_by_side(request, outcomes_by_test, name):
    """Report the outcome of ``check(name)``. The first parametrized case runs all of a test's checks in a thread pool.

    On small datasets, job runtime is dominated by single-threaded query planning.
    """

    def run_check(check):
        if request.function not in outcomes_by_test:
            cases = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes_by_test[request.function] = {
                    case: pool.submit(check, case) for case in cases
                }
        outcomes_by_test[request.function][name].result()

    return run_check


@pytest.fixture(scope="session")
def short_training():
    """Return a model config with a few small trees, for tests that do not depend on model quality."""
    config = ModelConfig.load()
    return replace(
        config, boosting=replace(config.boosting, trees=12, min_leaf_rows=20)
    )
