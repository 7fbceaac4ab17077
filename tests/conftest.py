"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallymart.operators import skew
from tallymart.runtime.session import DEFAULTS
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a zone west of UTC with DST, as results must be time zone independent."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULTS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(set_conf, monkeypatch):
    """Simulate cluster scale: disable auto-broadcast and treat every frequent key as skewed."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes, name):
    """Run a test's selected ``name`` cases concurrently and report each result separately.

    Spark jobs on so few rows spend most of their time waiting, so overlapping them is much faster.
    """
    test_fn = request.function
    cases = [item for item in request.session.items if item.function is test_fn]
    case_names = [case.callspec.params["name"] for case in cases]

    def run(check):
        if test_fn not in outcomes:
            with ThreadPoolExecutor(max_workers=5) as pool:
                outcomes[test_fn] = {
                    case_name: pool.submit(check, case_name) for case_name in case_names
                }
        outcomes[test_fn][name].result()

    return run


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "home")


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), ())
    )
