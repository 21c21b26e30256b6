"""Run all five stages as one application: land, refine, compact, profile and the drift gate."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from corpuslake.errors import BreachError
from corpuslake.operators.audit import SUCCESS
from corpuslake.operators.drift import DEFAULT_DRIFT_THRESHOLDS, Floor
from corpuslake.operators.poisoning import History
from corpuslake.plans.gold import publish
from corpuslake.plans.guards import (
    enforce_drift_thresholds,
    measure_corpus,
    screen_delivery,
)
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.land import land
from corpuslake.plans.layout import compact
from corpuslake.plans.refine import (
    DEFAULT_REFINE_OPTIONS,
    RefineOptions,
    finish_run,
    replace_silver,
)
from corpuslake.plans.runs import Result, Run, start_run
from corpuslake.sources import ParquetFolder
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.parquet import DATA_FILES

log = logging.getLogger(__name__)

BREACH = "BREACH"


def get_staged_profile(lake: Lakehouse, run_id: int) -> ParquetFolder:
    """Return the staging table for a run's profile, retained whether or not it is published."""
    return ParquetFolder(lake.spark, lake.path("runs", str(run_id), "profile"))


def run_lakehouse(
    lake: Lakehouse,
    source: str,
    pattern: str = DATA_FILES,
    *,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    floors: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
    trusted_history: History | None = None,
    run: Run | None = None,
    retries: int = 1,
    retry_delay: timedelta = timedelta(0),
) -> DataFrame:
    """Run the pipeline from source shards to gold, and return each stage's row count and status.

    A stage that exhausts its retries raises, and downstream stages do not run. Completed stages
    are recorded in storage, so calling again with the same run resumes where it stopped.

    Gold is published only if silver meets the drift thresholds and, given ``trusted_history``,
    passes poisoning checks. Otherwise the last stage has status ``BREACH`` and gold is unchanged.
    A failed audit write is non-fatal and is retried on the next call.
    """
    options.refuse_cap()
    run = run or start_run(lake)
    staged_profile = get_staged_profile(lake, run.id)
    log.info("run %d in %s mode under %s", run.id, lake.mode, lake.root)

    def run_stage(name: str, action: Callable[[], Result]) -> Result:
        if run.journal.has(name):
            log.info(
                "run %d has finished %s before and does not repeat it", run.id, name
            )
        return run.journal.once(
            name, lambda: _run_with_retries(name, action, retries, retry_delay)
        )

    def land_source() -> dict:
        mixed_schemas = options.conform_to is not None
        land(
            lake.spark,
            source,
            lake.bronze.path,
            pattern,
            mixed_schemas,
            lake.name_depth,
        )
        return {"rows": lake.bronze.read("shard string").count()}

    def refine_bronze() -> dict:
        counts = replace_silver(lake, run, options)
        return {"rows": lake.silver.read().count(), "counts": counts}

    def compact_silver() -> dict:
        compact(lake.silver)
        return {"rows": lake.silver.read().count()}

    def profile_silver() -> dict:
        profile_df, corpus_totals = measure_corpus(lake.silver.read())
        return {"rows": staged_profile.replace(profile_df), "corpus": corpus_totals}

    def publish_gold() -> dict:
        try:
            enforce_drift_thresholds(lake.spark, results["profile"]["corpus"], floors)
            if trusted_history is not None:
                screen_delivery(lake, trusted_history, lake.silver.read())
        except BreachError as error:
            log.error("run %d is not published: %s", run.id, error)
            return {"rows": 0, "status": BREACH}
        return {"rows": publish(staged_profile.read(), lake.gold)}

    results = {
        "land": run_stage("land", land_source),
        "refine": run_stage("refine", refine_bronze),
    }
    if (
        not run.journal.has("audit")
        and finish_run(lake, run, results["refine"]["counts"]).audited
    ):
        run.journal.record("audit", True)
    results["compact"] = run_stage("compact", compact_silver)
    results["profile"] = run_stage("profile", profile_silver)
    results["drift_gate"] = run_stage("drift_gate", publish_gold)

    summary = (
        (stage_no, name, result["rows"], result.get("status", SUCCESS))
        for stage_no, (name, result) in enumerate(results.items(), start=1)
    )
    schema = "stage_no int, stage string, row_count bigint, status string"
    return create_literal_df(lake.spark, summary, schema)


def _run_with_retries(
    name: str, action: Callable[[], Result], retries: int, delay: timedelta
) -> Result:
    for _ in range(retries):
        try:
            return action()
        except Exception as error:
            log.warning(
                "%s failed and will be tried again in %s: %s", name, delay, error
            )
            time.sleep(delay.total_seconds())
    return action()
