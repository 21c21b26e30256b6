"""Run ids and step checkpoints that make every job safe to retry."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.schemas import AUDIT_LOG
from corpuslake.sources import LogTable, ParquetFolder, filesystem

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class StepJournal:
    """A folder that records completed steps and their results."""

    spark: SparkSession
    folder: str

    def once(self, step: str, action: Callable[[], Result]) -> Result:
        """Run a step if needed and return its stored result, which must be JSON-serializable."""
        if not self.has(step):
            self.record(step, action())
        return filesystem.read_json(self.spark, self._entry(step))

    def has(self, step: str) -> bool:
        """Return whether a step has completed."""
        return filesystem.exists(self.spark, self._entry(step))

    def record(self, step: str, result: object) -> None:
        """Store a step's result, or raise ``FileExistsError`` if it already has one."""
        filesystem.create_json(self.spark, self._entry(step), result)

    def _entry(self, step: str) -> str:
        return filesystem.join(self.folder, f"{step}.json")


@dataclass(frozen=True)
class Run:
    """One execution of a job. Retries reuse its id and start time, so they write identical rows."""

    id: int
    started_at: datetime
    journal: StepJournal


def start_run(
    lake: Lakehouse,
    run_id: int | None = None,
    at: datetime | None = None,
    after: int | None = None,
) -> Run:
    """Start or resume run ``run_id``, reserving the next unused id if none is given.

    ``at`` is the start time of a new run and defaults to now. ``after`` is a known recent run id;
    passing it avoids scanning the logs for the maximum id.
    """
    start = (at or datetime.now(UTC)).isoformat()
    if run_id is None:
        run_id = _reserve_run_id(
            lake, _get_max_run_id(lake) if after is None else after, start
        )
    journal = _get_run_journal(lake, run_id)
    return Run(
        run_id, datetime.fromisoformat(journal.once("start", lambda: start)), journal
    )


def _reserve_run_id(lake: Lakehouse, after: int, start: str) -> int:
    for run_id in count(after + 1):
        try:
            _get_run_journal(lake, run_id).record("start", start)
        except FileExistsError:
            continue
        return run_id


def _get_max_run_id(lake: Lakehouse) -> int:
    names = filesystem.list_child_names(lake.spark, lake.path("runs"))
    max_id = max(
        (int(name) for name in names if name.removeprefix("-").isdigit()), default=0
    )
    max_id = _get_max_run_id_in_table(lake.dead_letters, max_id)
    try:
        max_id = _get_max_run_id_in_table(lake.audit_log, max_id)
    except Exception as error:
        log.warning(
            "the audit log is unreadable and is ignored in choosing a run id: %s", error
        )
    return max_id


def _get_max_run_id_in_table(table: LogTable, known_max: int) -> int:
    """Return the greater of ``known_max`` and the table's maximum run id.

    Only externally written rows can exceed ``known_max``, so files from known runs are skipped.
    """
    schema = StructType([AUDIT_LOG["run_id"]])
    if isinstance(table, ParquetFolder):
        run_ids = table.read_without_runs(schema, up_to=known_max)
    else:
        run_ids = table.read_or_empty(schema)
    return (
        known_max
        if run_ids.isLocal()
        else run_ids.agg(greatest(F.max("run_id"), lit(known_max))).first()[0]
    )


def _get_run_journal(lake: Lakehouse, run_id: int) -> StepJournal:
    return StepJournal(lake.spark, lake.path("runs", str(run_id)))
