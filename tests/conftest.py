"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from corpuslake import Lakehouse, build_session
from tests.tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone with DST, which must not affect results.

    Failed tasks are retried, as they are on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are tiny, so JVM startup time matters more than peak throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.driver.memory": "2g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Hadoop forks a process to chmod each local file, so skip checksum and _SUCCESS files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("corpuslake tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    previous = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            previous.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcasts and partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.corpuslake.broadcastBytes": -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_tables():
    """Return the path to the generated sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write edge-case tables with nulls, duplicates, ties, boundary values and unusual names."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write empty tables with the expected schemas."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def any_tables(request):
    """Parametrize over all three datasets, applying ``as_if_large`` to the edge-case tables."""
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    """Create an empty lakehouse in production mode."""
    return Lakehouse.at(spark, str(tmp_path / "lake"), "PROD")
