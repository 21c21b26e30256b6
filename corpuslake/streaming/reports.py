"""Streaming reports that are updated as shards arrive.

No watermark is set, because late data must always be counted. State is a few sums per domain or
day, and each batch is partially aggregated before the shuffle. The daily reports are small and are
fully overwritten from that state; the domain profile writes only the rows that changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from corpuslake.functions import utc_date, utc_midnight
from corpuslake.operators.drift import (
    METRICS,
    DEFAULT_DRIFT_THRESHOLDS,
    Floor,
    compute_corpus_profile,
    meets_floors,
)
from corpuslake.operators.gate import lazy_gate
from corpuslake.operators.ordering import get_latest_per_key
from corpuslake.operators.profile import domain_profile
from corpuslake.plans.gold import publish
from corpuslake.plans.lakehouse import Lakehouse
from corpuslake.plans.refine import DEFAULT_REFINE_OPTIONS, RefineOptions
from corpuslake.schemas import BRONZE, GOLD
from corpuslake.session import overriding
from corpuslake.sources import VersionedTable
from corpuslake.streaming.intake import (
    DEFAULT_TRIGGER_CONFIG,
    Pace,
    read_bronze_stream,
    start,
)

GATE_COUNTS = "gate_counts"
DRIFT_REPORT = "drift_report"

_GOLD_STREAM = "gold"
# State partitions each write a file per batch and are never coalesced; daily totals need only a few.
_DAILY_STATE_PARTITIONS = 4


def maintain_gold(
    lake: Lakehouse,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    schema: StructType = BRONZE,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
    fold_every: int = 20,
) -> StreamingQuery:
    """Incrementally update :func:`streamed_gold` with the domain profile of all ingested data.

    Each batch writes only the domains it changed. The query compacts the changes with
    :func:`fold_gold` every ``fold_every`` batches; also call it manually after the query stops.
    """
    profile_df = domain_profile(
        options.judge(read_bronze_stream(lake, schema, pace)).accepted
    )

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch appends duplicate rows, which are deduplicated on read.
        _gold_changes_table(lake).append(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        if (batch_id + 1) % fold_every == 0:
            fold_gold(lake)

    return start(
        profile_df, append_changes, lake, _GOLD_STREAM, pace, output_mode="update"
    )


def streamed_gold(lake: Lakehouse) -> DataFrame:
    """Return the domain profile as of the latest :func:`maintain_gold` batch."""
    return _read_latest_changes(lake).drop("batch_id")


def fold_gold(lake: Lakehouse) -> None:
    """Compact the change log to the latest row per domain and publish it to ``lake.gold``."""
    changes_table = _gold_changes_table(lake)
    if changes_table.exists():
        changes_table.replace(_read_latest_changes(lake))
        publish(changes_table.read().drop("batch_id"), lake.gold)


def _gold_changes_table(lake: Lakehouse) -> VersionedTable:
    return VersionedTable(lake.spark, lake.path("streams", _GOLD_STREAM, "profile"))


def _read_latest_changes(lake: Lakehouse) -> DataFrame:
    changes_df = _gold_changes_table(lake).read_or_empty(
        GOLD[:].add("batch_id", "long")
    )
    return get_latest_per_key(changes_df, "domain", ["batch_id"])


def maintain_gate_counts(
    lake: Lakehouse,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    schema: StructType = BRONZE,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
) -> StreamingQuery:
    """Maintain accepted and rejected counts per UTC crawl date in ``lake.state(GATE_COUNTS)``."""
    day = utc_midnight(utc_date(coalesce("crawled_at", "landed_at"))).alias(
        "window_start"
    )
    bronze_df = read_bronze_stream(lake, schema, pace)
    use_default_rules = options.rules is None
    gate = (
        lazy_gate(bronze_df, options.on_unknown)
        if use_default_rules
        else options.judge(bronze_df)
    )
    report_df = gate.counts(day).select(
        "window_start",
        col("accepted").alias("records_processed_clean"),
        col("rejected").alias("records_rejected_dlq"),
        (col("rejected") / col("row_count")).alias("reject_rate"),
    )
    return _start_daily_report_stream(report_df, lake, GATE_COUNTS, pace)


def maintain_drift_report(
    lake: Lakehouse,
    options: RefineOptions = DEFAULT_REFINE_OPTIONS,
    schema: StructType = BRONZE,
    pace: Pace = DEFAULT_TRIGGER_CONFIG,
    floors: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
    days: int = 3,
) -> StreamingQuery:
    """Maintain moving averages of the drift metrics in ``lake.state(DRIFT_REPORT)``.

    Sliding windows on ``landed_at`` span ``days`` days and start at each UTC midnight. Threshold
    breaches are reported but do not block processing.
    """
    accepted_df = options.judge(read_bronze_stream(lake, schema, pace)).accepted
    report_df = compute_corpus_profile(
        accepted_df, window("landed_at", f"{days} days", "1 day")
    ).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "documents",
        *METRICS,
        meets_floors(floors).alias("passed"),
    )
    return _start_daily_report_stream(report_df, lake, DRIFT_REPORT, pace)


def _start_daily_report_stream(
    report_df: DataFrame, lake: Lakehouse, name: str, pace: Pace
) -> StreamingQuery:
    def overwrite_report(batch_df: DataFrame, _batch_id: int) -> None:
        lake.state(name).replace(batch_df)

    with overriding(
        lake.spark, {"spark.sql.shuffle.partitions": _DAILY_STATE_PARTITIONS}
    ):
        return start(
            report_df, overwrite_report, lake, name, pace, output_mode="complete"
        )
