"""Analysis, deduplication and recovery of dead-letter records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    max_by,
    when,
)

from corpuslake.functions import utc_date
from corpuslake.operators.gate import (
    QualityGate,
    Rule,
    gate,
    standard_failure_conditions,
)
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.operators.ordering import get_latest_per_key
from corpuslake.operators.revisions import get_latest_revisions, with_revised_scores
from corpuslake.sources.scratch import materialize

REJECTION_METADATA_COLUMNS = (
    "run_id",
    "rejection_reason",
    "rejected_at",
    "failed_rules",
)


def summarize_rejection_causes(dead_letters: DataFrame) -> DataFrame:
    """Count rejected rows by day and combination of failed checks.

    Causes are recomputed because the stored reason is the same generic message for all of them.
    """
    failures = concat_ws(
        ",", *(when(cond, name) for name, cond in standard_failure_conditions().items())
    )
    causes = when(col("faults") == "", "none").otherwise(col("faults"))
    day_total = F.sum("row_count").over(Window.partitionBy("rejected_on"))
    return (
        dead_letters.withColumn("faults", failures)
        .groupBy(utc_date("rejected_at").alias("rejected_on"), causes.alias("causes"))
        .agg(count("*").alias("row_count"), count_distinct("run_id").alias("runs"))
        .withColumn("day_share", col("row_count") / day_total)
    )


def summarize_writes_per_run(dead_letters: DataFrame) -> DataFrame:
    """Return each run's write count, stored row count, and last write's timestamp and size.

    A write is identified by run id and rejection timestamp; a retried run has several.
    """
    return (
        dead_letters.groupBy("run_id", "rejected_at")
        .count()
        .groupBy("run_id")
        .agg(
            count("*").alias("writes"),
            F.sum("count").alias("stored"),
            F.max("rejected_at").alias("last_write_at"),
            max_by("count", "rejected_at").alias("last_write"),
        )
    )


def deduplicate_retry_writes(dead_letters: DataFrame) -> DataFrame:
    """Keep all rows from each run's latest write and drop earlier writes."""
    latest = broadcast_if_small(
        dead_letters.groupBy("run_id").agg(F.max("rejected_at").alias("rejected_at"))
    )
    return dead_letters.join(latest, latest.columns, "left_semi").select(
        *dead_letters.columns
    )


def find_unresolved_documents(
    dead_letters: DataFrame, delivery_gate: QualityGate
) -> DataFrame:
    """Return rejected ids not accepted in any delivery, with rejection counts and timestamps."""
    rejections = materialize(
        dead_letters.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("run_id").alias("runs"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )
    gate_results = delivery_gate.rows.select(
        "id", delivery_gate.is_accepted.alias("good")
    )
    matched = gate_results.join(broadcast_if_small(rejections.select("id")), "id")
    delivery_status = matched.groupBy("id").agg(bool_or("good").alias("good"))
    return (
        rejections.join(delivery_status, "id", "left")
        .filter(~col("good").eqNullSafe(True))
        .select(*rejections.columns, col("good").isNotNull().alias("delivered_again"))
    )


def find_recoverable_documents(
    dead_letters: DataFrame,
    revisions: DataFrame,
    silver: DataFrame,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Return each id's latest dead letter if it passes with its latest score and is not in silver.

    The result has the silver columns plus ``revised``. All three inputs are deduplicated by id
    before joining to avoid skew from hot keys, and silver is first filtered to the candidate ids.
    """
    latest = get_latest_per_key(
        dead_letters.filter(col("id").isNotNull()).drop("cleaned_text"),
        "id",
        order_by=["rejected_at", "int_score", "text", "url"],
    )
    candidates = latest.drop(*REJECTION_METADATA_COLUMNS)
    rescored = with_revised_scores(candidates, get_latest_revisions(revisions))
    accepted = materialize(
        gate(rescored.select(*candidates.columns, "revised"), rules).accepted
    )
    existing_ids = silver.select("id").join(
        broadcast_if_small(accepted.select("id")), "id", "left_semi"
    )
    return accepted.join(existing_ids.distinct(), "id", "left_anti")
