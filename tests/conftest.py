"""Fixtures for a shared local Spark session and the sample tables with edge-case rows appended."""

import os

import pyarrow as pa
import pytest

from riskloom.runtime import build_session
from riskloom.sources.tables import SCHEMAS
from tests.samples import make_edge_case_rows
from tests.support import to_arrow_table, read_input, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone or on Arrow batch boundaries.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
    }
    session = build_session("riskloom tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir(spark, tmp_path_factory):
    return _with_edge_case_rows("sf0.001", tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="session")
def medium_dir(spark, tmp_path_factory):
    return _with_edge_case_rows("sf0.01", tmp_path_factory.mktemp("medium"))


def _with_edge_case_rows(sample_name, output_dir):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample_name)
    edge_case_rows = make_edge_case_rows()
    edge_case_tables = {
        name: to_arrow_table(name, edge_case_rows.get(name, [])) for name in SCHEMAS
    }
    tables = {
        name: pa.concat_tables([read_input(source_dir, name).cast(rows.schema), rows])
        for name, rows in edge_case_tables.items()
    }
    return write_tables(output_dir, **tables)
