"""Dead-letter jobs: replay rejected documents and remove duplicates written by retries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from corpuslake.functions import zero_if_null
from corpuslake.operators.dead_letters import (
    deduplicate_retry_writes,
    find_recoverable_documents,
    summarize_writes_per_run,
)
from corpuslake.operators.gate import Rule
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.sources import ParquetFolder, filesystem, write_table
from corpuslake.sources.scratch import materialize_with_totals

log = logging.getLogger(__name__)


def replay_dead_letters(
    lake: Lakehouse, revisions: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Append rejected documents that pass with their latest score to silver, and return them.

    The dead letters are not modified, so they still reconcile with the audit log. Replay is
    idempotent because ids already in silver are skipped.
    """
    recovered, totals = materialize_with_totals(
        find_recoverable_documents(
            lake.dead_letters.read(), revisions, lake.silver.read(), rules
        ),
        documents=count("*"),
    )
    if totals["documents"]:
        lake.silver.append(recovered.drop("revised"))
    log.info("recovered %d document(s)", totals["documents"])
    return recovered


def repair_dead_letters(dead_letters: ParquetFolder, destination: str) -> DataFrame:
    """Copy each run's latest write to a new folder and return before and after counts per run.

    The source is never modified, so it stays usable even if the repair fails.
    """
    spark = dead_letters.spark
    if filesystem.paths_overlap(spark, dead_letters.path, destination):
        raise ValueError(
            f"{destination} overlaps the dead letters that it is to replace"
        )
    source_df = dead_letters.read()
    write_table(deduplicate_retry_writes(source_df), destination)

    retained_counts = (
        ParquetFolder(spark, destination)
        .read(source_df.schema)
        .groupBy("run_id")
        .count()
    )
    return (
        summarize_writes_per_run(source_df)
        .join(retained_counts, "run_id", "left")
        .select(
            "run_id",
            "writes",
            col("stored").alias("rows_before"),
            zero_if_null("count").alias("rows_kept"),
            col("last_write_at").alias("kept_at"),
        )
    )
