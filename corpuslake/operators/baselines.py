"""Anomaly detection for batches and domains, using baselines derived from the data.

All checks run on aggregates per crawl batch, shard or domain, never on individual documents.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    median,
    nanvl,
    row_number,
    sequence,
    shiftright,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from corpuslake.functions import records
from corpuslake.operators.drift import METRICS
from corpuslake.sources.scratch import materialize

_EPSILON = 1e-9


def unpivot_metrics(profile: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each corpus profile row into one row per ``metric``, with its ``observed`` mean."""
    return profile.select(
        *id_cols, records({"metric": m, "observed": col(m)} for m in METRICS)
    )


def compare_to_moving_baseline(
    profile: DataFrame,
    batch_col: str = "dump",
    window_size: int = 3,
    tolerance: float = 0.1,
) -> DataFrame:
    """Compare each batch's means with the moving average of the previous ``window_size`` batches.

    A metric is breached when it falls below the baseline by more than the relative
    ``tolerance``. Batches are ordered by name, so those with a null name are excluded.
    """
    baseline_window = (
        Window.partitionBy("metric").orderBy(batch_col).rowsBetween(-window_size, -1)
    )
    below_threshold = col("observed") < (1 - tolerance) * col("baseline")
    return (
        unpivot_metrics(profile.filter(col(batch_col).isNotNull()), batch_col)
        .withColumn("baseline", avg("observed").over(baseline_window))
        .withColumn("breached", below_threshold.eqNullSafe(True))
    )


def language_totals(
    silver: DataFrame, batch_col: str = "dump", min_confidence: float = 0.8
) -> DataFrame:
    """Aggregate document counts, high-confidence counts and score totals by batch and language."""
    score = nanvl(col("language_score"), lit(None))
    return silver.groupBy(batch_col, "language").agg(
        count("*").alias("documents"),
        count_if(score >= min_confidence).alias("confident"),
        count(score).alias("scores"),
        F.sum(score).alias("score_sum"),
    )


def compare_to_language_baseline(
    totals: DataFrame,
    batch_col: str = "dump",
    window_size: int = 3,
    tolerance: float = 0.1,
    max_distance: float = 0.1,
) -> DataFrame:
    """Compare each batch from :func:`language_totals` with the moving average of prior batches.

    A batch is flagged when its share of high-confidence documents falls below the baseline by
    more than the relative ``tolerance``, or when ``mix_distance`` exceeds ``max_distance``.
    ``mix_distance`` is the total variation distance from the baseline's language distribution.
    """
    totals = materialize(totals.filter(col(batch_col).isNotNull()))
    batch_window = Window.orderBy(batch_col)
    baseline_window = batch_window.rowsBetween(-window_size, -1)
    means = totals.groupBy(batch_col).agg(
        F.sum("documents").alias("documents"),
        try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_language_score"),
        (F.sum("confident") / F.sum("documents")).alias("confident_share"),
    )
    batches = means.select(
        batch_col,
        "documents",
        "avg_language_score",
        avg("avg_language_score")
        .over(baseline_window)
        .alias("baseline_language_score"),
        "confident_share",
        avg("confident_share").over(baseline_window).alias("baseline_confident_share"),
        (row_number().over(batch_window) - 1).alias("place"),
    )

    # Weight each language share positively in its own batch and negatively in every later batch
    # whose baseline includes it.
    shares = totals.withColumnRenamed("documents", "rows").join(batches, batch_col)
    target_index = explode(sequence("place", col("place") + window_size)).alias("at")
    weight = when(col("at") == col("place"), 1).otherwise(
        -1 / least("at", lit(window_size))
    )
    distances = (
        shares.select("language", "place", "rows", "documents", target_index)
        .filter(col("at") > 0)
        .groupBy("at", "language")
        .agg(F.sum(weight * col("rows") / col("documents")).alias("difference"))
        .groupBy(col("at").alias("place"))
        .agg((F.sum(F.abs("difference")) / 2).alias("mix_distance"))
    )
    shortfall = (1 - tolerance) * col("baseline_confident_share") - col(
        "confident_share"
    )
    breached = greatest(shortfall, col("mix_distance") - max_distance) > _EPSILON
    comparison = batches.join(distances, "place", "left").drop("place")
    return comparison.withColumn("breached", breached.eqNullSafe(True))


def compare_to_passing_baseline(
    profile: DataFrame,
    batch_col: str = "dump",
    window_size: int = 3,
    tolerance: float = 0.1,
) -> DataFrame:
    """Compare each batch with the medians of the last ``window_size`` passing batches.

    Failed batches are excluded from the baseline, so sustained bad data cannot lower it. Each
    result depends on all previous ones, so this is computed as a fold. Its state grows with the
    number of crawl batches, not the number of documents.
    """
    named_batches = profile.filter(col(batch_col).isNotNull())
    batches = array_sort(collect_list(struct(batch_col, *METRICS)))
    result_type = (
        f"struct<{batch_col}:{dict(profile.dtypes)[batch_col]},avg_quality:double,avg_char_length:double,"
        "baseline_quality:double,baseline_length:double,passed:boolean>"
    )

    def build_state(baseline: Column, results: Column) -> Column:
        return struct(baseline.alias("trusted"), results.alias("verdicts"))

    def evaluate_batch(acc: Column, batch: Column) -> Column:
        baseline = acc["trusted"]
        median_quality, median_length = (
            _median(baseline[metric]) for metric in METRICS
        )
        quality_ok = batch["avg_quality"] >= (1 - tolerance) * median_quality
        length_ok = batch["avg_char_length"] >= (1 - tolerance) * median_length
        passed = coalesce(quality_ok & length_ok, lit(True))
        fields = struct(
            *(batch[name] for name in (batch_col, *METRICS)),
            median_quality,
            median_length,
            passed,
        )
        result = array(fields.cast(result_type))
        new_baseline = when(passed, F.slice(concat(result, baseline), 1, window_size))
        return build_state(
            new_baseline.otherwise(baseline), concat(acc["verdicts"], result)
        )

    empty = array().cast(f"array<{result_type}>")
    results = aggregate(
        batches, build_state(empty, empty), evaluate_batch, lambda acc: acc["verdicts"]
    )
    return named_batches.agg(results.alias("verdicts")).select(inline("verdicts"))


def _median(values: Column) -> Column:
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2


def learn_thresholds(profile: DataFrame, num_mads: float = 4.5) -> DataFrame:
    """Compute a threshold per metric, ``num_mads`` median absolute deviations below the median.

    Medians prevent bad historical batches from lowering the thresholds. Each median buffers only
    one value per batch, and the broadcast has one row per metric.
    """
    observed = materialize(unpivot_metrics(profile))
    medians = observed.groupBy("metric").agg(median("observed").alias("centre"))
    mad = median(F.abs(col("observed") - col("centre")))
    return (
        observed.join(broadcast(medians), "metric")
        .groupBy("metric")
        .agg((F.max("centre") - num_mads * mad).alias("learned_floor"))
    )


def compare_to_thresholds(
    profile: DataFrame, thresholds: DataFrame, batch_col: str = "shard"
) -> DataFrame:
    """Compare each batch with the output of :func:`learn_thresholds`.

    Metrics without a threshold pass.
    """
    metric_thresholds = thresholds.filter(col("metric").isin(*METRICS))
    below_threshold = col("observed") < col("learned_floor")
    return (
        unpivot_metrics(profile, batch_col)
        .join(broadcast(metric_thresholds), "metric", "left")
        .select(batch_col, "metric", "observed", "learned_floor")
        .withColumn("passed", ~below_threshold.eqNullSafe(True))
    )


def find_outlier_domains(profile: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Flag domains with low mean scores by iterative sigma clipping, recording the removal round.

    Extreme outliers inflate the standard deviation and mask milder ones, so clipping repeats
    until none remain. The remaining domains are always selected by a single cutoff, so each
    iteration is one aggregation over the materialized profile and the query plan does not grow.
    """
    domains = materialize(
        profile.select("domain", "total_documents", "avg_educational_score")
    )
    score = col("avg_educational_score")
    agg_exprs = (avg(score), stddev_pop(score), F.min(score))
    cutoffs: list[float] = []
    while True:
        remaining = domains.filter(score >= max(cutoffs, default=-math.inf))
        mean, stddev, min_score = remaining.agg(*agg_exprs).first()
        if mean is None or min_score >= (
            cutoff := mean - num_stddevs * stddev - _EPSILON
        ):
            break
        cutoffs.append(cutoff)
    round_exprs = (when(score < cutoff, i) for i, cutoff in enumerate(cutoffs, start=1))
    return domains.withColumn(
        "removed_in_round", coalesce(*round_exprs, lit(None).cast("int"))
    )
