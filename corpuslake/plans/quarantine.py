"""Quarantine rows that pass the quality gate but belong to a suspect shard or day."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from corpuslake.operators.drift import (
    DEFAULT_DRIFT_THRESHOLDS,
    Floor,
    compute_corpus_profile,
    with_drift_verdict,
)
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.refine import (
    ACCEPTED,
    HELD,
    REJECTED,
    DEFAULT_REFINE_OPTIONS,
    RefineOptions,
    finish_run,
    read_bronze,
    silver_partition,
    move_rejects_to_dead_letters,
)
from corpuslake.plans.runs import Run, start_run
from corpuslake.sources.routing import write_routed
from corpuslake.sources.scratch import materialize

log = logging.getLogger(__name__)


def refine_with_quarantine(
    lake: Lakehouse,
    thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    run: Run | None = None,
) -> DataFrame:
    """Refine bronze, quarantining shards that breach a drift threshold instead of failing the run.

    Returns each shard's metrics and verdict. Quarantined rows are excluded from silver and from
    the audit record's clean count. The hold log records both the clean and quarantined counts.
    """
    run = run or start_run(lake)
    validated = replace(options, row_cap=None).judge(read_bronze(lake, options))
    profile = compute_corpus_profile(
        validated.rows, "shard", counting=validated.is_accepted
    )
    verdicts = materialize(with_drift_verdict(profile, thresholds))
    failed_shards = broadcast_if_small(
        verdicts.filter(col("verdict") != "pass").select("shard", "verdict")
    )

    routes = {
        ACCEPTED: validated.is_accepted & col("verdict").isNull(),
        HELD: validated.is_accepted,
        REJECTED: validated.is_rejected,
    }
    flagged_df = validated.rows.join(failed_shards, "shard", "left").select(
        *validated.rows.columns, "verdict"
    )
    partitioning = {ACCEPTED: silver_partition(lake, flagged_df)}
    routed = write_routed(
        flagged_df, lake.silver.draft(), routes, partitioning, without=["verdict"]
    )
    quarantine(lake, routed.read(HELD).join(failed_shards, "shard"), run)
    routed.discard(HELD)
    move_rejects_to_dead_letters(
        lake, routed, run, options, replace=not lake.accumulates_rejects
    )
    lake.silver.commit([routed.folder], routed.schema)
    finish_run(lake, run, routed.counts)
    return verdicts


def quarantine(lake: Lakehouse, df: DataFrame, run: Run) -> int:
    """Append accepted rows with a ``verdict`` column to the quarantine. Idempotent per run."""
    with_run_id = df.withColumn("run_id", lit(run.id).cast("bigint"))
    return lake.quarantine.append_run(with_run_id, run.id)


def release_from_quarantine(
    lake: Lakehouse, run_id: int, condition: Column | str = "true"
) -> int:
    """Append a run's quarantined rows that match ``condition`` to silver after review.

    Each run can be released only once, so later calls are no-ops regardless of the condition. The
    rows remain in quarantine for auditing. A later full refine of bronze revalidates them.
    """
    release_key = f"quarantine-{run_id}"
    if lake.silver.holds_run(release_key, run_id):
        log.warning(
            "the quarantine of run %d was released before; nothing is added", run_id
        )
        return 0
    approved_df = (
        lake.quarantine.read().filter(col("run_id") == run_id).filter(condition)
    )
    if approved_df.isEmpty():
        raise LookupError(f"run {run_id} has no such rows in quarantine")
    released_count = lake.silver.append(
        approved_df.drop("verdict", "run_id"), last_run={release_key: run_id}
    )
    log.info("released %d row(s) of run %d", released_count, run_id)
    return released_count
