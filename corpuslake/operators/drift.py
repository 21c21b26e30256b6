"""Corpus-level drift checks of mean score and mean length against fixed thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from corpuslake.errors import DriftError
from corpuslake.functions import char_length, format_metric, records, zero_if_null

METRICS = ("avg_quality", "avg_char_length")


@dataclass(frozen=True)
class Floor:
    """An inclusive minimum threshold for a metric."""

    metric: str
    minimum: float

    @property
    def is_met(self) -> Column:
        """Whether a row of metrics meets this threshold."""
        return col(self.metric) >= self.minimum


# Minimum mean score and mean length for a healthy corpus, in evaluation order.
# A low score suggests a contaminated crawl; a low length suggests truncated text.
DEFAULT_DRIFT_THRESHOLDS = (Floor("avg_quality", 2.5), Floor("avg_char_length", 500.0))

_BREACH_STATUS_BY_METRIC = {
    "avg_quality": "quality_breach",
    "avg_char_length": "length_breach",
}


def compute_corpus_profile(
    documents: DataFrame, *group_by: str | Column, counting: Column | None = None
) -> DataFrame:
    """Compute ``documents``, ``avg_quality`` and ``avg_char_length``, overall or per group.

    Means default to 0.0, so an empty corpus fails the drift check. If ``counting`` is given, only
    rows matching that condition are aggregated, but groups with no matches are still returned.
    """
    is_included = col("_counted")
    return (
        documents.withColumn("_counted", lit(True) if counting is None else counting)
        .groupBy(*group_by)
        .agg(
            count_if(is_included).alias("documents"),
            zero_if_null(avg(when(is_included, col("int_score")))).alias("avg_quality"),
            zero_if_null(avg(when(is_included, char_length("cleaned_text")))).alias(
                "avg_char_length"
            ),
        )
    )


def first_breached_metric(
    thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
) -> Column:
    """Return the name of the first metric below its threshold, or null if there is none."""
    breaches = (when(~threshold.is_met, threshold.metric) for threshold in thresholds)
    return coalesce(*breaches, lit(None).cast("string"))


def meets_floors(thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS) -> Column:
    """Return whether a row of metrics meets every threshold."""
    return first_breached_metric(thresholds).isNull()


def with_drift_verdict(
    profile: DataFrame, thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS
) -> DataFrame:
    """Add a ``verdict`` column containing ``pass`` or the status of the first breach."""
    breaches = (
        when(
            ~threshold.is_met,
            _BREACH_STATUS_BY_METRIC.get(
                threshold.metric, f"{threshold.metric}_breach"
            ),
        )
        for threshold in thresholds
    )
    return profile.withColumn("verdict", coalesce(*breaches, lit("pass")))


def build_drift_report(
    profile: DataFrame, thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS
) -> DataFrame:
    """Report observed and minimum values per threshold. ``stops_run`` marks the first breach."""
    return profile.select(
        records(
            {
                "metric": threshold.metric,
                "observed": col(threshold.metric).cast("double"),
                "minimum": float(threshold.minimum),
                "passed": threshold.is_met,
                "shown": format_metric(threshold.metric),
                "stops_run": first_breached_metric(thresholds).eqNullSafe(
                    threshold.metric
                ),
            }
            for threshold in thresholds
        )
    )


def check_drift(
    silver: DataFrame, thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS
) -> DataFrame:
    """Build the drift report for an entire table."""
    return build_drift_report(compute_corpus_profile(silver), thresholds)


def enforce(report: DataFrame) -> None:
    """Stop the run by raising :class:`DriftError` for the report's first breach, if any."""
    breach = report.filter("stops_run").first()
    if breach is not None:
        raise DriftError(breach["metric"], breach["observed"], breach["minimum"])
