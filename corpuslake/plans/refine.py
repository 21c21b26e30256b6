"""The refine job: write silver, dead letters and an audit record in one pass over bronze."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from corpuslake.operators.audit import REFINE_JOB, build_audit_record
from corpuslake.operators.conform import conform_to_schema
from corpuslake.operators.gate import (
    QualityGate,
    OnUnknown,
    Rule,
    annotate_rejects,
    gate,
)
from corpuslake.operators.ordering import limit_ordered_rows
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.runs import Run, start_run
from corpuslake.schemas import GATE_COLUMNS, require_columns
from corpuslake.sources import read_by_schema
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.routing import RoutedRows, write_routed
from corpuslake.sources.shard_folders import shard_folder
from corpuslake.sources.versioned import mixed_partition

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED = "rejected"
HELD = "held"
ROW_LIMIT_ORDER = ("id", "shard", "int_score", "text")

_MAX_AUDIT_ATTEMPTS = 2


@dataclass(frozen=True)
class RefineOptions:
    """Options for reading and validating documents."""

    rules: Sequence[Rule] | None = None
    """Quality gate rules. Defaults to the standard rules."""
    on_unknown: OnUnknown = "reject"
    """How to handle rows that fail no rule but have an unknown result for at least one."""
    row_cap: int | None = None
    """Maximum rows to refine, ordered by ``ROW_LIMIT_ORDER``. Only for trial runs of refine."""
    conform_to: StructType | None = None
    """Target schema. If set, files of any schema are accepted and conformed to it."""
    name_failed_rules: bool = False
    """Store ``failed_rules`` with each dead letter."""

    def conformed(self, raw_df: DataFrame) -> DataFrame:
        """Conform raw documents to the ``conform_to`` schema, if set."""
        return (
            raw_df
            if self.conform_to is None
            else conform_to_schema(raw_df, self.conform_to)
        )

    def judge(self, bronze: DataFrame) -> QualityGate:
        """Apply the configured quality gate to every input row."""
        self.refuse_cap()
        conformed = self.conformed(bronze)
        require_columns(conformed.schema, GATE_COLUMNS)
        return gate(conformed, self.rules, self.on_unknown)

    def refuse_cap(self) -> None:
        """Raise if ``row_cap`` is set, for jobs whose partial output would appear complete."""
        if self.row_cap is not None:
            raise ValueError(
                "this job takes all of its input; only refine accepts a row cap"
            )


DEFAULT_REFINE_OPTIONS = RefineOptions()


@dataclass(frozen=True)
class RefineResult:
    """Row counts for a run. ``audited`` is false if its audit record could not be written."""

    run_id: int
    accepted: int
    rejected: int
    audited: bool


def refine(
    lake: Lakehouse,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    run: Run | None = None,
) -> RefineResult:
    """Overwrite silver with bronze's accepted rows, write the rejects and log both counts."""
    run = run or start_run(lake)
    return finish_run(lake, run, replace_silver(lake, run, options))


def replace_silver(lake: Lakehouse, run: Run, options: RefineOptions) -> dict[str, int]:
    """Run :func:`refine` without the audit record. Rejects are written before silver commits."""
    routed = split(lake, read_bronze(lake, options), replace(options, row_cap=None))
    move_rejects_to_dead_letters(
        lake, routed, run, options, replace=not lake.accumulates_rejects
    )
    lake.silver.commit([routed.folder], routed.schema)
    return routed.counts


def read_bronze(
    lake: Lakehouse, options: RefineOptions = DEFAULT_REFINE_OPTIONS
) -> DataFrame:
    """Read a run's input documents from bronze, logging each schema found."""
    if options.conform_to is None:
        scans = [lake.bronze.read()]
    else:
        scans = read_by_schema(lake.spark, lake.bronze.path)
    for scan in scans:
        log.info("found in bronze: %s", scan.schema.simpleString())

    bronze = reduce(DataFrame.unionByName, map(options.conformed, scans))
    require_columns(bronze.schema, GATE_COLUMNS)
    if options.row_cap is None:
        return bronze
    return limit_ordered_rows(
        bronze,
        options.row_cap,
        [name for name in ROW_LIMIT_ORDER if name in bronze.columns],
    )


def split(lake: Lakehouse, bronze: DataFrame, options: RefineOptions) -> RoutedRows:
    """Clean and validate in one pass, staging accepted and rejected rows in a silver draft."""
    validated = options.judge(bronze)
    routes = {ACCEPTED: validated.is_accepted, REJECTED: validated.is_rejected}
    partitioning = {ACCEPTED: silver_partition(lake, validated.rows)}
    return write_routed(validated.rows, lake.silver.draft(), routes, partitioning)


def silver_partition(lake: Lakehouse, df: DataFrame) -> Column:
    """Return the expression that assigns each refined row to a silver partition."""
    return (
        coalesce(shard_folder(), mixed_partition())
        if _is_partitioned_by_shard(lake, df)
        else mixed_partition()
    )


def _is_partitioned_by_shard(lake: Lakehouse, df: DataFrame) -> bool:
    """Return whether to partition silver and the dead letters by shard.

    Both mirror bronze's layout so that a shard is replaced the same way in every table. Files that
    bypassed landing may each contain many shards, so partitioning them would create small files.
    """
    return "shard" in df.columns and lake.bronze.is_sharded()


def as_dead_letters(
    rejected_df: DataFrame, run: Run, options: RefineOptions
) -> DataFrame:
    """Add the run id, run timestamp and rejection reason to rejected rows."""
    if options.name_failed_rules:
        rejected_df = rejected_df.withColumn(
            "failed_rules", QualityGate(rejected_df, options.rules).failed_rules
        )
    annotated_df = annotate_rejects(rejected_df, run.started_at)
    return annotated_df.withColumn("run_id", lit(run.id).cast("bigint"))


def write_rejects(
    lake: Lakehouse,
    rejected_df: DataFrame,
    run: Run,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    replace: bool = False,
) -> int:
    """Write a run's rejected rows to the dead-letter table and return the row count.

    Appends by default, or overwrites if ``replace`` is set. Idempotent per run.
    """
    dead_letters = as_dead_letters(rejected_df, run, options)
    by_shard = _is_partitioned_by_shard(lake, rejected_df)
    if replace:
        return lake.dead_letters.replace(dead_letters, by_shard)
    if by_shard:
        return lake.dead_letters.append_run_by_shard(dead_letters, run.id)
    return lake.dead_letters.append_run(dead_letters, run.id)


def move_rejects_to_dead_letters(
    lake: Lakehouse,
    routed: RoutedRows,
    run: Run,
    options: RefineOptions,
    replace: bool = False,
) -> None:
    """Move the staged rejected rows to the dead-letter table."""
    write_rejects(lake, routed.read(REJECTED), run, options, replace)
    routed.discard(REJECTED)


def finish_run(
    lake: Lakehouse, run: Run, counts: Mapping[str, int], job_name: str = REFINE_JOB
) -> RefineResult:
    """Append a run's audit record, retrying once.

    Write failures are logged rather than raised because the data is already committed. Jobs that
    can quarantine rows also append the record to the hold log with ``records_held``, so the
    accepted, rejected and held counts there sum to the input row count.
    """
    accepted_count = counts[ACCEPTED]
    rejected_count = counts[REJECTED]
    log.info(
        "run %d accepted %d row(s) and rejected %d",
        run.id,
        accepted_count,
        rejected_count,
    )
    totals = create_literal_df(
        lake.spark,
        [(accepted_count, rejected_count)],
        "accepted bigint, rejected bigint",
    )
    record = build_audit_record(totals, run.id, lake.mode, run.started_at, job_name)
    for _ in range(_MAX_AUDIT_ATTEMPTS):
        try:
            lake.audit_log.append_run(record, run.id)
            if HELD in counts:
                held_count = lit(counts[HELD]).cast("bigint")
                lake.hold_log.append_run(
                    record.withColumn("records_held", held_count), run.id
                )
        except Exception as error:
            log.warning(
                "run %d succeeded, but its audit record was not stored: %s",
                run.id,
                error,
            )
        else:
            return RefineResult(run.id, accepted_count, rejected_count, audited=True)
    return RefineResult(run.id, accepted_count, rejected_count, audited=False)
