import os

import pytest

from shelfpulse.session import build_session
from tests import tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST transitions, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables at the smallest scale factor with enough series to measure accuracy."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Path to small tables that cover the edge cases of every rule."""
    return tables.write(
        tmp_path_factory.mktemp("odd"),
        **tables.make_edge_case_search_tables(),
        **tables.make_edge_case_metric_tables(),
    )


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Factory that writes the given rows to a folder of input tables, leaving unspecified tables empty."""
    return lambda **rows_by_table: tables.write(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
