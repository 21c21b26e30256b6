"""Test helpers for fault injection and for inspecting output files and shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, input_file_name, rand, spark_partition_id

from corpuslake.sources import VersionedTable

INJECTED_FAILURE_MESSAGE = "staged failure"


class SimulatedCrash(BaseException):
    """Simulates an abrupt process exit that bypasses error handlers and retries."""


def kill(*_args, **_kwargs):
    """Raise :class:`SimulatedCrash`. Patch a function with this to simulate a crash there."""
    raise SimulatedCrash


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that fails inside a task when evaluated."""
    return df.filter(
        assert_true(
            rand() > spark_partition_id() + 2, INJECTED_FAILURE_MESSAGE
        ).isNull()
    )


def with_first_attempt_failure(df: DataFrame, marker_path: Path) -> DataFrame:
    """Make each task's first attempt emit all its rows, touch ``marker_path`` and then fail."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise OSError("the task was lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def data_files(folder: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``, to detect rewrites."""
    files = (path for path in Path(folder).rglob("*.parquet") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def get_current_file_sizes(table: VersionedTable) -> dict[Path, int]:
    """Return the size in bytes of each data file that contains the table's current rows."""
    uris = table.read().select(input_file_name()).distinct().collect()
    paths = (Path(unquote(urlparse(uri).path)) for (uri,) in uris)
    return {path: path.stat().st_size for path in paths}


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is filled on exit with the block's shuffle write ``rows`` and ``bytes``."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setJobGroup(job_group, "measured")
    yield metrics
    sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = (
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    )
    # In a long session Spark evicts skipped stages immediately. They wrote no shuffle data.
    stage_ids = filter(
        tracker.getStageInfo, (stage_id for job in jobs for stage_id in job.stageIds)
    )
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics["rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)
