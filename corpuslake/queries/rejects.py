"""Queries that write, analyze, repair and replay the dead-letter queue (DLQ)."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from corpuslake.operators.dead_letters import (
    summarize_rejection_causes,
    find_unresolved_documents,
)
from corpuslake.operators.gate import REJECTION_REASON, lazy_gate
from corpuslake.plans.recovery import repair_dead_letters, replay_dead_letters
from corpuslake.plans.refine import refine, write_rejects
from corpuslake.plans.runs import start_run
from corpuslake.queries import sql
from corpuslake.queries.inputs import (
    DEAD_LETTERS,
    DELIVERY,
    DELIVERY_RUN_AT,
    HISTORY,
    HISTORY_RUN_AT,
    SCORE_REVISIONS,
    accepted,
    load,
    table_path,
    create_scratch_lakehouse,
)
from corpuslake.sources import ParquetFolder
from corpuslake.sources.scratch import new_scratch_path


def dlq_replace(
    spark: SparkSession, data_dir: str, at: datetime = HISTORY_RUN_AT
) -> DataFrame:
    """Refine in development mode, which overwrites the DLQ, and return the new dead letters."""
    lake = create_scratch_lakehouse(spark, bronze=table_path(data_dir, HISTORY))
    lake.dead_letters.replace(load(spark, data_dir, DEAD_LETTERS))
    refine(lake, run=start_run(lake, at=at))
    return lake.dead_letters.read().drop("run_id")


REPLACED_DEAD_LETTERS_SQL = f"""
SELECT {sql.BRONZE_COLUMNS}, cleaned_text, '{REJECTION_REASON}' AS rejection_reason,
    TIMESTAMP '2026-02-01 06:30:00' AS rejected_at
FROM {sql.with_validation_columns()} WHERE NOT ok
"""


def dlq_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two runs to the DLQ, retry the second, and count the dead letters per run."""
    lake = create_scratch_lakehouse(spark, "PROD")
    lake.dead_letters.replace(load(spark, data_dir, DEAD_LETTERS))
    first_run = start_run(lake, at=HISTORY_RUN_AT)
    second_run = start_run(lake, at=DELIVERY_RUN_AT, after=first_run.id)
    retry_run = start_run(lake, second_run.id)
    for table, run in (
        (HISTORY, first_run),
        (DELIVERY, second_run),
        (DELIVERY, retry_run),
    ):
        write_rejects(lake, lazy_gate(load(spark, data_dir, table)).rejected, run)
    return (
        lake.dead_letters.read()
        .groupBy("run_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )


DEAD_LETTERS_PER_RUN_SQL = f"""
WITH latest AS (SELECT coalesce(max(run_id), 0) FROM dead_letters)
SELECT run_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    max(rejected_at) AS last_rejected_at
FROM (
    SELECT run_id, id, timezone('UTC', rejected_at) AS rejected_at FROM dead_letters
    UNION ALL SELECT (FROM latest) + 1, id, TIMESTAMP '2026-02-01 06:30:00'
        FROM {sql.with_validation_columns()} WHERE NOT ok
    UNION ALL SELECT (FROM latest) + 2, id, TIMESTAMP '2026-02-03 06:30:00'
        FROM {sql.with_validation_columns("bronze_incoming")} WHERE NOT ok)
GROUP BY run_id
"""


def dlq_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rejection causes in the DLQ by day."""
    return summarize_rejection_causes(load(spark, data_dir, DEAD_LETTERS))


CAUSE_BREAKDOWN_SQL = f"""
SELECT timezone('UTC', rejected_at)::DATE AS rejected_on,
    coalesce(nullif(concat_ws(',',
        if(id IS NULL, 'null_id', NULL), if(text IS NULL, 'null_text', NULL),
        if(chars <= 200, 'short_text', NULL), if(int_score IS NULL, 'null_score', NULL),
        if(int_score < 0 OR int_score > 5, 'bad_score', NULL)), ''), 'none') AS causes,
    count(*) AS row_count, count(DISTINCT run_id) AS runs,
    count(*) / sum(count(*)) OVER (PARTITION BY rejected_on) AS day_share
FROM {sql.with_validation_columns("dead_letters")} GROUP BY rejected_on, causes
"""


def dlq_drop_retry_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dead letters written by retried runs and report the rows retained per run."""
    source_dlq = ParquetFolder(spark, table_path(data_dir, DEAD_LETTERS))
    return repair_dead_letters(source_dlq, new_scratch_path(spark, "repaired"))


RETRY_REPAIR_SQL = """
SELECT run_id, count(DISTINCT rejected_at) AS writes, count(*) AS rows_before,
    count(*) FILTER (rejected_at = latest) AS rows_kept, timezone('UTC', max(latest)) AS kept_at
FROM (SELECT *, max(rejected_at) OVER (PARTITION BY run_id) AS latest FROM dead_letters)
GROUP BY run_id
"""


def dlq_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate dead letters with their revised scores and return the recovered documents."""
    dead_letters = ParquetFolder(spark, table_path(data_dir, DEAD_LETTERS))
    lake = replace(create_scratch_lakehouse(spark), dead_letters=dead_letters)
    lake.silver.replace(accepted(spark, data_dir))
    recovered_df = replay_dead_letters(lake, load(spark, data_dir, SCORE_REVISIONS))
    return recovered_df.select("id", "url", "int_score", "cleaned_text", "revised")


_RESCORED_DEAD_LETTERS = f"""(
    SELECT id, url, text, if(r.revised, revised_score, int_score) AS int_score,
        r.revised IS NOT NULL AS revised
    FROM (
        SELECT * FROM dead_letters
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY rejected_at DESC,
            int_score DESC NULLS LAST, text DESC NULLS LAST, url DESC NULLS LAST) = 1)
    LEFT JOIN {sql.LATEST_REVISIONS} r USING (id))"""

RECOVERED_DOCUMENTS_SQL = f"""
SELECT id, url, int_score, cleaned_text, revised FROM {sql.silver(_RESCORED_DEAD_LETTERS)}
WHERE id NOT IN (SELECT id FROM {sql.silver()})
"""


def dlq_open_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected documents with no accepted version in the historical or incoming batch."""
    bronze_df = load(spark, data_dir, HISTORY).unionByName(
        load(spark, data_dir, DELIVERY)
    )
    return find_unresolved_documents(
        load(spark, data_dir, DEAD_LETTERS), lazy_gate(bronze_df)
    )


OPEN_DOCUMENTS_SQL = f"""
SELECT id, count(*) AS row_count, count(DISTINCT run_id) AS runs,
    timezone('UTC', min(rejected_at)) AS first_rejected_at,
    timezone('UTC', max(rejected_at)) AS last_rejected_at,
    id IN (SELECT id FROM {sql.BOTH_BATCHES} WHERE id IS NOT NULL) AS delivered_again
FROM dead_letters
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM {sql.silver(sql.BOTH_BATCHES)})
GROUP BY id
"""
