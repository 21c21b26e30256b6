"""Queries that append to and report on the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from corpuslake.operators.audit import (
    daily_summary,
    reconcile_with_dead_letters,
    detect_reject_spikes,
)
from corpuslake.plans.refine import refine
from corpuslake.plans.runs import start_run
from corpuslake.queries import sql
from corpuslake.queries.inputs import (
    AUDIT_LOG,
    DEAD_LETTERS,
    HISTORY,
    HISTORY_RUN_AT,
    load,
    table_path,
    create_scratch_lakehouse,
)

AUDITED_RUN_AT = HISTORY_RUN_AT.replace(microsecond=250_000)

_LATEST_RECORDS = r"""(
    SELECT run_id, env_mode, records_processed_clean AS good, records_rejected_dlq AS bad,
        CASE WHEN regexp_full_match(execution_timestamp,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
            AND execution_timestamp NOT LIKE '0000%'
        THEN try_cast(execution_timestamp AS TIMESTAMP) END AS executed_at
    FROM audit_log
    QUALIFY row_number() OVER (PARTITION BY run_id
        ORDER BY executed_at DESC NULLS LAST, good DESC, bad DESC, env_mode DESC) = 1)"""


def audit_append(
    spark: SparkSession, data_dir: str, at: datetime = AUDITED_RUN_AT
) -> DataFrame:
    """Run refine once in production mode and return the updated audit log."""
    lake = create_scratch_lakehouse(spark, "prod", bronze=table_path(data_dir, HISTORY))
    lake.audit_log.replace(load(spark, data_dir, AUDIT_LOG))
    refine(lake, run=start_run(lake, at=at))
    return lake.audit_log.read()


APPENDED_LOG_SQL = f"""
SELECT * FROM audit_log
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM audit_log), 'silver_clean_processing',
    '2026-02-01T06:30:00.250000', 'PROD', count(*) FILTER (ok), count(*) FILTER (NOT ok), 'SUCCESS'
FROM {sql.with_validation_columns()}
"""


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, row counts and reject rate per day and mode."""
    return daily_summary(load(spark, data_dir, AUDIT_LOG))


DAILY_SUMMARY_SQL = f"""
SELECT executed_at::DATE AS run_date, env_mode, count(*) AS runs, sum(good)::BIGINT AS clean,
    sum(bad)::BIGINT AS rejected, rejected / nullif(clean + rejected, 0) AS reject_rate,
    count(*) FILTER (good = 0 AND bad = 0) AS empty_runs
FROM {_LATEST_RECORDS} GROUP BY run_date, env_mode
"""


def audit_reject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's reject rate with a trailing three-day baseline."""
    return detect_reject_spikes(load(spark, data_dir, AUDIT_LOG))


REJECT_SPIKES_SQL = f"""
SELECT run_id, executed_at, bad / nullif(total, 0) AS reject_rate,
    earlier_bad / nullif(earlier_total, 0) AS baseline_rate,
    coalesce((bad * earlier_total - 3 * earlier_bad * total)
        * sign(total) * sign(earlier_total) > 0, false) AS spike
FROM (
    SELECT *, good + bad AS total, sum(bad) OVER earlier AS earlier_bad,
        sum(good + bad) OVER earlier AS earlier_total
    FROM {_LATEST_RECORDS} WHERE executed_at IS NOT NULL
    WINDOW earlier AS (ORDER BY executed_at
        RANGE BETWEEN INTERVAL 72 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
"""


def audit_dlq_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged reject count with its rows in the dead-letter table."""
    return reconcile_with_dead_letters(
        load(spark, data_dir, AUDIT_LOG), load(spark, data_dir, DEAD_LETTERS)
    )


REJECT_RECONCILIATION_SQL = """
SELECT run_id, logged, coalesce(all_writes, 0) AS stored, coalesce(latest_write, 0) AS last_write,
    CASE WHEN logged IS NULL THEN 'no_audit' WHEN logged = stored THEN 'match'
        WHEN logged = last_write THEN 'retry_copies' ELSE 'mismatch' END AS verdict
FROM (SELECT run_id, max(records_rejected_dlq) AS logged FROM audit_log GROUP BY run_id)
FULL JOIN (
    SELECT run_id, count(*) AS all_writes, count(*) FILTER (rejected_at = latest) AS latest_write
    FROM (SELECT *, max(rejected_at) OVER (PARTITION BY run_id) AS latest FROM dead_letters)
    GROUP BY run_id) USING (run_id)
"""
