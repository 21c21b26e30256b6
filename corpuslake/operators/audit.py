"""Audit records of refine runs, and reports over the audit log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, signum, try_divide, when

from corpuslake.functions import (
    exact,
    iso_utc,
    parse_iso_utc,
    records,
    run_timestamp,
    shift,
    utc_date,
    zero_if_null,
)
from corpuslake.operators.dead_letters import summarize_writes_per_run
from corpuslake.operators.ordering import get_latest_per_key, compute_running_totals

# Default job name and status logged for a completed refine run.
REFINE_JOB = "silver_clean_processing"
SUCCESS = "SUCCESS"


def build_audit_record(
    counts: DataFrame,
    run_id: int,
    mode: str,
    executed_at: datetime | None = None,
    job_name: str = REFINE_JOB,
    status: str = SUCCESS,
) -> DataFrame:
    """Build an audit log record from a row of ``accepted`` and ``rejected`` counts."""
    return counts.select(
        lit(run_id).cast("bigint").alias("run_id"),
        lit(job_name).alias("job_name"),
        iso_utc(run_timestamp(executed_at)).alias("execution_timestamp"),
        lit(mode.upper()).alias("env_mode"),
        col("accepted").alias("records_processed_clean"),
        col("rejected").alias("records_rejected_dlq"),
        lit(status).alias("status"),
    )


def get_latest_records(audit_log: DataFrame) -> DataFrame:
    """Return the latest audit record for each run.

    ``executed_at`` is null if none of the run's timestamps can be parsed.
    """
    parsed = audit_log.select(
        "run_id",
        parse_iso_utc("execution_timestamp").alias("executed_at"),
        col("records_processed_clean").alias("clean"),
        col("records_rejected_dlq").alias("rejected"),
        "env_mode",
    )
    return get_latest_per_key(
        parsed, "run_id", ["executed_at", "clean", "rejected", "env_mode"]
    )


def daily_summary(audit_log: DataFrame) -> DataFrame:
    """Aggregate run counts, row counts and reject rate by UTC day and mode."""
    total_clean = F.sum("clean")
    total_rejected = F.sum("rejected")
    return (
        get_latest_records(audit_log)
        .groupBy(utc_date("executed_at").alias("run_date"), "env_mode")
        .agg(
            count("*").alias("runs"),
            total_clean.alias("clean"),
            total_rejected.alias("rejected"),
            try_divide(total_rejected, total_clean + total_rejected).alias(
                "reject_rate"
            ),
            count_if((col("clean") == 0) & (col("rejected") == 0)).alias("empty_runs"),
        )
    )


def detect_reject_spikes(
    audit_log: DataFrame, lookback: timedelta = timedelta(hours=72), factor: int = 3
) -> DataFrame:
    """Flag runs whose reject rate exceeds ``factor`` times the rate in the ``lookback`` window.

    A sliding window over the whole log would run in a single task. Instead, each run's counts
    are added to a running total at its timestamp and subtracted ``lookback`` later. A run's
    baseline is the running total before any updates at its own timestamp.
    """
    executed_at = col("executed_at")
    rejected = col("rejected")
    rows = col("rows")
    runs = get_latest_records(audit_log).filter(executed_at.isNotNull())
    events = runs.withColumn("rows", col("clean") + rejected).select(
        "run_id",
        "rejected",
        "rows",
        records(
            [
                {"executed_at": executed_at, "sign": 0},
                {"executed_at": executed_at, "sign": 1},
                {"executed_at": shift(executed_at, lookback), "sign": -1},
            ]
        ),
    )
    sign = col("sign")
    running_totals, _ = compute_running_totals(
        events,
        [executed_at, F.abs(sign), col("run_id")],
        earlier_rejected=sign * rejected,
        earlier_rows=sign * rows,
    )
    excess = (
        exact(rejected) * col("earlier_rows")
        - exact("earlier_rejected") * rows * factor
    )
    is_spike = signum(excess) * signum(rows) * signum("earlier_rows") > 0
    return running_totals.filter(sign == 0).select(
        "run_id",
        "executed_at",
        try_divide(rejected, rows).alias("reject_rate"),
        try_divide("earlier_rejected", "earlier_rows").alias("baseline_rate"),
        is_spike.alias("spike"),
    )


def reconcile_with_dead_letters(
    audit_log: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Reconcile logged and stored reject counts per run to detect lost records and retries."""
    logged_counts = audit_log.groupBy("run_id").agg(
        F.max("records_rejected_dlq").alias("logged")
    )
    status = (
        when(col("logged").isNull(), "no_audit")
        .when(col("logged") == col("stored"), "match")
        .when(col("logged") == col("last_write"), "retry_copies")
        .otherwise("mismatch")
    )
    return (
        logged_counts.join(summarize_writes_per_run(dead_letters), "run_id", "full")
        .select(
            "run_id",
            "logged",
            zero_if_null("stored").alias("stored"),
            zero_if_null("last_write").alias("last_write"),
        )
        .withColumn("verdict", status)
    )
