"""Distribution drift, per-domain drift attribution and vocabulary shift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    row_number,
    split,
    try_divide,
    when,
)

from corpuslake.functions import (
    char_length,
    exact,
    int_div,
    records,
    sum_if,
    zero_if_null,
)
from corpuslake.operators.gate import MAX_SCORE, MIN_SCORE
from corpuslake.operators.profile import with_features
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.scratch import materialize, materialize_with_totals


def distribution_diff(
    baseline: DataFrame,
    current: DataFrame,
    bucket_width: int = 250,
    max_bucket: int = 20,
) -> DataFrame:
    """Compare row counts and shares per score and length bucket, including empty buckets."""
    length_bucket = least(
        int_div(char_length("cleaned_text"), bucket_width), lit(max_bucket)
    )
    buckets = records(
        [
            {"metric": "score", "bucket": col("int_score").cast("int")},
            {"metric": "length", "bucket": length_bucket.cast("int")},
        ]
    )
    placeholder_buckets = create_literal_df(
        baseline.sparkSession,
        [("score", score, None) for score in range(MIN_SCORE, MAX_SCORE + 1)]
        + [("length", bucket, None) for bucket in range(max_bucket + 1)],
        "metric string, bucket int, is_current boolean",
    )
    counts = (
        _union_baseline_and_current(baseline.select(buckets), current.select(buckets))
        .unionByName(placeholder_buckets)
        .groupBy("metric", "bucket")
        .agg(
            *(
                count_if(cond).alias(f"{dataset}_rows")
                for dataset, cond in _dataset_filters().items()
            )
        )
    )

    def compute_share(count_col: str) -> Column:
        return zero_if_null(
            try_divide(count_col, F.sum(count_col).over(Window.partitionBy("metric")))
        )

    return counts.withColumns(
        {
            "baseline_share": compute_share("baseline_rows"),
            "current_share": compute_share("current_rows"),
        }
    ).withColumn("share_change", col("current_share") - col("baseline_share"))


def compute_ks_distance(silver: DataFrame, batch_col: str = "dump") -> DataFrame:
    """Compute each batch's exact Kolmogorov-Smirnov distance from the corpus for score and length.

    The maximum difference between the two empirical CDFs occurs at or just before a value in
    the batch, so each batch is joined only on its own values rather than on all corpus values.
    """
    values = records(
        [
            {"metric": "score", "value": col("int_score")},
            {"metric": "length", "value": char_length("cleaned_text")},
        ]
    )
    histogram = materialize(
        silver.select(batch_col, values)
        .groupBy(batch_col, "metric", "value")
        .agg(count("*").alias("rows"))
    )
    corpus_histogram = histogram.groupBy("metric", "value").agg(
        F.sum("rows").alias("rows")
    )
    corpus_ecdf = _with_ecdf(corpus_histogram, "corpus", "metric").drop("rows")
    batch_ecdf = _with_ecdf(
        histogram.filter(col(batch_col).isNotNull()), "batch", "metric", batch_col
    )
    ecdf_diff = greatest(
        F.abs(col("batch_at") - col("corpus_at")),
        F.abs(col("batch_before") - col("corpus_before")),
    )
    is_score = col("metric") == "score"
    return (
        batch_ecdf.join(corpus_ecdf, ["metric", "value"])
        .groupBy(batch_col)
        .agg(
            sum_if(is_score, "rows").alias("documents"),
            F.max(when(is_score, ecdf_diff)).alias("score_distance"),
            F.max(when(~is_score, ecdf_diff)).alias("length_distance"),
        )
    )


def _with_ecdf(histogram: DataFrame, prefix: str, *group_by: str) -> DataFrame:
    """Add each group's empirical CDF: the share of rows at or below, and below, each value."""
    window = Window.partitionBy(*group_by)
    cumulative = F.sum("rows").over(window.orderBy("value"))
    total = F.sum("rows").over(window)
    return histogram.withColumns(
        {
            f"{prefix}_at": cumulative / total,
            f"{prefix}_before": (cumulative - col("rows")) / total,
        }
    )


def domain_attribution(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Decompose the change in mean score and mean length into additive per-domain contributions.

    A domain's effect on a dataset is the sum of its rows' deviations from the baseline mean,
    divided by the dataset's size. Its contribution is its current effect minus its baseline
    effect. Returns no rows if either dataset is empty.
    """
    measures = {
        "documents": lit(1),
        "quality": col("int_score"),
        "length": col("char_length"),
    }
    sums = {
        f"{dataset}_{name}": sum_if(cond, measure)
        for dataset, cond in _dataset_filters().items()
        for name, measure in measures.items()
    }
    features = (
        with_features(df).select("domain", "int_score", "char_length")
        for df in (baseline, current)
    )
    domains, totals = materialize_with_totals(
        _union_baseline_and_current(*features)
        .groupBy("domain")
        .agg(*(s.alias(name) for name, s in sums.items())),
        **{name: zero_if_null(F.sum(name)) for name in sums},
    )

    def compute_effect(dataset: str, metric: str) -> Column:
        baseline_mean = totals[f"baseline_{metric}"] / max(
            totals["baseline_documents"], 1
        )
        deviation = (
            col(f"{dataset}_{metric}") - col(f"{dataset}_documents") * baseline_mean
        )
        return deviation / max(totals[f"{dataset}_documents"], 1)

    both_non_empty = (
        totals["baseline_documents"] > 0 and totals["current_documents"] > 0
    )
    return domains.filter(lit(both_non_empty)).select(
        "domain",
        "baseline_documents",
        "current_documents",
        (
            compute_effect("current", "quality") - compute_effect("baseline", "quality")
        ).alias("quality_contribution"),
        (
            compute_effect("current", "length") - compute_effect("baseline", "length")
        ).alias("length_contribution"),
    )


def vocabulary_shift(
    baseline: DataFrame, current: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` tokens with the largest change in relative document frequency.

    Changes are ranked as exact fractions.
    """
    # Prepend a space so that every document contains the empty token. Its counts are then the
    # maximum and equal the dataset sizes, which avoids a second scan of the text.
    tokens = split(concat(lit(" "), "cleaned_text"), " ")
    token = explode(array_distinct(tokens)).alias("token")
    counts, sizes = materialize_with_totals(
        _union_baseline_and_current(baseline.select(token), current.select(token))
        .groupBy("token")
        .agg(
            *(
                count_if(cond).alias(f"{dataset}_documents")
                for dataset, cond in _dataset_filters().items()
            )
        ),
        baseline=zero_if_null(F.max("baseline_documents")),
        current=zero_if_null(F.max("current_documents")),
    )
    scaled_change = (
        exact("current_documents") * sizes["baseline"]
        - exact("baseline_documents") * sizes["current"]
    )
    scale = float(sizes["baseline"] * sizes["current"])
    order_by = [F.abs(scaled_change).desc(), asc("token")]
    return (
        counts.filter((col("token") != "") & lit(scale > 0))
        .orderBy(*order_by)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*order_by)).alias("token_rank"),
            "token",
            "baseline_documents",
            "current_documents",
            try_divide(scaled_change.cast("double"), lit(scale)).alias("share_change"),
        )
    )


def _union_baseline_and_current(baseline: DataFrame, current: DataFrame) -> DataFrame:
    return baseline.withColumn("is_current", lit(False)).unionByName(
        current.withColumn("is_current", lit(True))
    )


def _dataset_filters() -> dict[str, Column]:
    return {"baseline": ~col("is_current"), "current": col("is_current")}
