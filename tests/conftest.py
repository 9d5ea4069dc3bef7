"""Shared pytest fixtures for the Spark session and source tables."""

import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from estatebook import build_session
from estatebook.sources.schemas import SCHEMAS
from tests import awkward
from tests.support import Landing


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="compare the jobs on the tables in this folder, as they are"
    )
    parser.addoption(
        "--seed", type=int, default=1, help="make up a different awkward tenant"
    )


def read_rows(source_dir):
    return {
        table: pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead on small inputs.
            "spark.driver.defaultJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
            ),
            "spark.ui.showConsoleProgress": "false",
            # The logs span a DST transition in this time zone, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def source(request, spark, tmp_path_factory):
    """Return the path to sample tables with edge cases, nulls and duplicates, in two files each."""
    if request.config.getoption("--tables"):
        return request.config.getoption("--tables")
    sample = read_rows(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
    landing = Landing(tmp_path_factory.mktemp("tables"))
    for table, rows in awkward.add_edge_cases(
        sample, request.config.getoption("--seed")
    ).items():
        landing.add(table, rows[::2])
        landing.add(table, rows[1::2])
    return landing.root


@pytest.fixture(scope="session")
def tables(source):
    """Return the rows of each `source` table as plain dictionaries."""
    return read_rows(source)


@pytest.fixture(scope="session")
def duck(source):
    """Yield an in-memory DuckDB connection loaded with the `source` tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {table} AS FROM '{files}'")
        yield connection


@pytest.fixture
def landing(spark, tmp_path):
    """Return a landing zone with empty tables for a test to populate."""
    return Landing.empty(tmp_path / "landed")


@pytest.fixture
def land(spark, tmp_path_factory):
    """Return a factory that writes the given tables to a new source directory and returns its path."""

    def create_source(**rows_by_table):
        landing_zone = Landing.empty(tmp_path_factory.mktemp("landed"))
        for table in rows_by_table:
            landing_zone.add(table, rows_by_table[table])
        return landing_zone.root

    return create_source


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and AQE partition coalescing to simulate large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
