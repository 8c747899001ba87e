import os
from pathlib import Path

import duckdb
import pytest

from plumbline.session import local_session
from plumbline.sources.tables import SCHEMAS
from tests.support.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="the folders of TEST_DATA_DIR that jobs are checked on; 'awkward' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", "sf0.01,awkward").split(
            ","
        )
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small tables with hot keys, ties and edge-case values, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a function that runs DuckDB SQL on the test tables and returns rows as dictionaries."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")

    def run_query(statement):
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    return run_query


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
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
