"""Shared fixtures: a Spark session and the data directory for end-to-end tests."""

import functools
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import SCHEMAS
from tests.support.awkward import build_edge_case_rows
from tests.support.files import make_input_table


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        metavar="FOLDER",
        help="run the end-to-end tests on this folder of TEST_DATA_DIR, without added rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored_dir(request):
    """Return the stored tables' directory: the medium-sized dataset unless ``--tables`` is set."""
    return str(
        Path(
            os.environ["TEST_DATA_DIR"],
            request.config.getoption("--tables") or "sf0.01",
        )
    )


@pytest.fixture(scope="session")
def data_dir(request, stored_dir, tmp_path_factory):
    """Return a directory of the stored tables, plus edge-case rows unless ``--tables`` is set."""
    if request.config.getoption("--tables"):
        return stored_dir
    tmp_dir = tmp_path_factory.mktemp("data")
    for name, rows in build_edge_case_rows().items():
        edge_case_table = make_input_table(name, rows)
        stored_table = pq.read_table(f"{stored_dir}/{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, stored_table]),
            tmp_dir / f"{name}.parquet",
        )
    return str(tmp_dir)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Provide a function that runs a DuckDB query on the inputs and returns an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield functools.cache(
            lambda statement: connection.sql(statement).to_arrow_table()
        )


@pytest.fixture
def out(spark, tmp_path):
    """Return a fresh job output whose path contains a space, as real paths can."""
    return JobOutput(spark, str(tmp_path / "out put"))


@pytest.fixture
def configure(spark):
    """Provide a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_blocks(configure):
    """Disable adaptive partition coalescing so that small datasets still span many tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
