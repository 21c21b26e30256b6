"""Streaming circuit breaker that blocks writes to silver once a day fails its drift checks."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from corpuslake.functions import utc_date
from corpuslake.operators.drift import (
    DEFAULT_DRIFT_THRESHOLDS,
    Floor,
    compute_corpus_profile,
    meets_floors,
)
from corpuslake.operators.gate import QualityGate
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.quarantine import quarantine
from corpuslake.plans.refine import (
    ACCEPTED,
    HELD,
    REJECTED,
    DEFAULT_REFINE_OPTIONS,
    RefineOptions,
    silver_partition,
)
from corpuslake.plans.runs import StepJournal
from corpuslake.schemas import BRONZE
from corpuslake.sources import ParquetFolder
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.routing import write_routed
from corpuslake.streaming.intake import (
    DEFAULT_TRIGGER_CONFIG,
    read_bronze_stream,
    start,
)
from corpuslake.streaming.refine import IdempotentBatchWriter

log = logging.getLogger(__name__)

RELEASED, BREACHED = "released", "breached"

_STREAM_NAME = "circuit_breaker"
_DAILY_VERDICT_SCHEMA = (
    "landed_on date, documents bigint, avg_quality double, avg_char_length double, "
    "state string, batch_id bigint"
)


def release_healthy_days(
    lake: Lakehouse,
    floors: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    schema: StructType = BRONZE,
) -> StreamingQuery:
    """Refine new bronze files into silver until a day falls below a drift threshold.

    Each UTC day of ``landed_at`` is evaluated separately before any of its rows are released.
    Accepted rows from the breaching day and all later days are quarantined, even across restarts.
    The query processes all available files in one batch and stops, so run it on complete days.
    """
    writer = IdempotentBatchWriter(lake, _STREAM_NAME, options)

    def process_batch(bronze_df: DataFrame, batch_id: int) -> None:
        gate = options.judge(bronze_df)
        states = _evaluate_daily_drift(lake, gate, floors, batch_id)

        def day_has_state(state: str) -> Column:
            return utc_date("landed_at").isin(
                [day for day in states if states[day] == state]
            )

        routes = {
            ACCEPTED: gate.is_accepted & day_has_state(RELEASED),
            HELD: gate.is_accepted,
            REJECTED: gate.is_rejected,
        }
        partitioning = {ACCEPTED: silver_partition(lake, gate.rows)}
        routed = write_routed(gate.rows, lake.silver.draft(), routes, partitioning)
        if routed.counts[HELD]:
            verdict = when(day_has_state(BREACHED), BREACHED).otherwise(HELD)
            held_df = routed.read(HELD).withColumn("verdict", verdict)
            quarantine(lake, held_df, writer.run_of(batch_id))
            routed.discard(HELD)
        writer.store(routed, batch_id)

    return start(
        read_bronze_stream(lake, schema, DEFAULT_TRIGGER_CONFIG),
        process_batch,
        lake,
        _STREAM_NAME,
        DEFAULT_TRIGGER_CONFIG,
    )


def day_verdicts(lake: Lakehouse) -> DataFrame:
    """Return the metrics and state of each day evaluated by :func:`release_healthy_days`."""
    return _daily_state_log(lake).read_or_empty(_DAILY_VERDICT_SCHEMA).drop("batch_id")


def held_since(lake: Lakehouse) -> date | None:
    """Return the day that tripped the circuit breaker, or ``None`` if it is not tripped."""
    breach = _get_unresolved_breach(lake)
    return None if breach is None else breach["landed_on"]


def lift_hold(lake: Lakehouse) -> None:
    """Reset the circuit breaker after a breach is resolved, so new days can be released.

    Held rows stay quarantined until ``release_from_quarantine`` is called for them.
    """
    breach = _get_unresolved_breach(lake)
    if breach is not None:
        _open_journal(lake, "lifted").record(f"batch-{breach['batch_id']}", True)


def _evaluate_daily_drift(
    lake: Lakehouse, gate: QualityGate, floors: Sequence[Floor], batch_id: int
) -> dict[date, str]:
    """Compute and store the state of each day in a batch. Collects one row per calendar day."""
    # A replayed batch must produce the same states, even if the breaker has since been reset.
    is_tripped = _open_journal(lake, "holding").once(
        f"batch-{batch_id}", lambda: _get_unresolved_breach(lake) is not None
    )
    day = utc_date("landed_at").alias("landed_on")
    daily_df = compute_corpus_profile(gate.rows, day, counting=gate.is_accepted)

    states, verdicts = {}, []
    for landed_on, *metrics, passed in sorted(
        daily_df.select("*", meets_floors(floors)).collect()
    ):
        if is_tripped:
            states[landed_on] = HELD
        elif passed:
            states[landed_on] = RELEASED
        else:
            states[landed_on], is_tripped = BREACHED, True
            log.error(
                "%s misses a drift floor; it and all later days are held", landed_on
            )
        verdicts.append((landed_on, *metrics, states[landed_on], batch_id))
    verdicts_df = create_literal_df(lake.spark, verdicts, _DAILY_VERDICT_SCHEMA)
    _daily_state_log(lake).append_run(verdicts_df.coalesce(1), batch_id)
    return states


def _get_unresolved_breach(lake: Lakehouse) -> Row | None:
    breaches_df = (
        _daily_state_log(lake)
        .read_or_empty(_DAILY_VERDICT_SCHEMA)
        .filter(col("state") == BREACHED)
    )
    latest = breaches_df.orderBy(desc("batch_id")).first()
    if latest is None or _open_journal(lake, "lifted").has(
        f"batch-{latest['batch_id']}"
    ):
        return None
    return latest


def _daily_state_log(lake: Lakehouse) -> ParquetFolder:
    return ParquetFolder(lake.spark, lake.path("streams", _STREAM_NAME, "days"))


def _open_journal(lake: Lakehouse, name: str) -> StepJournal:
    return StepJournal(lake.spark, lake.path("streams", _STREAM_NAME, name))
