"""Shared pytest fixtures."""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from formsift.operators.lookups import SMALL_TABLE_SETTING
from formsift.sources.storage import SHARED_FOLDER_SETTING
from tests import awkward
from tests.support import write_tables

# The tests run thousands of tiny queries, so compilation dominates the runtime.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession with a non-UTC time zone and workers that can't import the package."""
    work_dir = tmp_path_factory.mktemp("spark")
    with contextlib.chdir(work_dir):
        session = (
            SparkSession.builder.master("local[*]")
            .config("spark.sql.shuffle.partitions", "8")
            .config("spark.sql.session.timeZone", "Asia/Kolkata")
            .config("spark.driver.memory", "4g")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config(map=_FAST_STARTUP_CONF)
            .getOrCreate()
        )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(work_dir / "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """A session with small-table optimizations and shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data directory with 8,000 realistic responses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small data directory of edge cases: ties, duplicates and malformed text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory with a form definition and CSV headers, but no responses."""
    tables = awkward.generate_tables()
    metadata_tables = {
        name: tables[name] for name in ("answer_choices", "survey_questions")
    }
    for name in ("raw_csv_lines", "shard_csv_lines"):
        metadata_tables[name] = [line for line in tables[name] if line["line_no"] == 1]
    return write_tables(tmp_path_factory.mktemp("empty"), **metadata_tables)
