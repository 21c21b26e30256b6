"""Profiles of the silver layer by web domain, crawl batch and language.

Text is reduced to numeric metrics and partially aggregated before the shuffle, so a domain or
batch that holds much of the corpus does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from corpuslake.functions import (
    approx_tokens,
    char_length,
    records,
    sum_if,
    url_domain,
    zero_if_null,
)
from corpuslake.operators.gate import MAX_SCORE, MIN_SCORE, QualityGate
from corpuslake.operators.ordering import compute_running_totals
from corpuslake.sources.literals import create_literal_df

MIN_DOCUMENTS = 2

# Additive counts and sums from which all profile averages are derived. Unlike averages, they can
# be added and subtracted, which incremental and streaming profiles rely on.
TOTAL_COLUMNS = ("documents", "texts", "tokens", "chars", "scores", "score_sum")


def with_features(
    silver_df: DataFrame, url_column: str = "url", text_column: str = "cleaned_text"
) -> DataFrame:
    """Add each document's ``domain``, ``approx_tokens`` and ``char_length``."""
    return silver_df.withColumns(
        {
            "domain": url_domain(url_column),
            "approx_tokens": approx_tokens(text_column),
            "char_length": char_length(text_column),
        }
    )


def aggregate_totals(silver_df: DataFrame, *group_by: str) -> DataFrame:
    """Compute :data:`TOTAL_COLUMNS` for each group. ``domain`` is derived from the URL."""
    return (
        with_features(silver_df)
        .groupBy(*group_by)
        .agg(
            F.count("id").alias("documents"),
            F.count("cleaned_text").alias("texts"),
            F.sum("approx_tokens").alias("tokens"),
            F.sum("char_length").alias("chars"),
            F.count("int_score").alias("scores"),
            F.sum("int_score").alias("score_sum"),
        )
    )


def roll_up_totals(totals_df: DataFrame, *group_by: str) -> DataFrame:
    """Roll up :data:`TOTAL_COLUMNS` to a coarser grain."""
    return totals_df.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def profile_from_totals(
    totals_df: DataFrame, group_by: str = "domain", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Build the gold profile from one row of :data:`TOTAL_COLUMNS` per group."""
    return totals_df.filter(col("documents") >= min_documents).select(
        group_by,
        col("documents").alias("total_documents"),
        try_divide("tokens", "texts").alias("avg_tokens_per_doc"),
        try_divide("score_sum", "scores").alias("avg_educational_score"),
    )


def drift_metrics_from_totals() -> list[Column]:
    """Derive the averages checked by the drift thresholds from :data:`TOTAL_COLUMNS`."""
    return [
        zero_if_null(try_divide("score_sum", "scores")).alias("avg_quality"),
        zero_if_null(try_divide("chars", "texts")).alias("avg_char_length"),
    ]


def domain_profile(
    silver_df: DataFrame, group_by: str = "domain", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Build the gold profile: document count, average tokens and average score per domain.

    Domains with fewer than ``min_documents`` documents are excluded.
    """
    return profile_from_totals(
        aggregate_totals(silver_df, group_by), group_by, min_documents
    )


def gold_sort_order() -> list[Column]:
    """Return the gold sort order: document count descending, then domain name with nulls last."""
    return [desc("total_documents"), asc_nulls_last("domain")]


def rank_domains(profile_df: DataFrame) -> DataFrame:
    """Rank all domains in gold sort order and add their cumulative share of documents."""
    ranked_df, totals = compute_running_totals(
        profile_df.select("domain", "total_documents"),
        gold_sort_order(),
        domain_rank=lit(1),
        cumulative_documents=col("total_documents"),
    )
    cumulative_share = try_divide(
        "cumulative_documents", lit(totals["cumulative_documents"])
    )
    return ranked_df.select(
        "domain_rank",
        "domain",
        "total_documents",
        "cumulative_documents",
        cumulative_share.alias("cumulative_share"),
    )


def get_top_domains(
    silver_df: DataFrame,
    group_by: str = "dump",
    top_n: int = 10,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the ``top_n`` domains in each batch with their share of its documents.

    The batch total is aggregated alongside the domains and ranked first, which avoids a second
    pass. Spark applies the rank limit in each task before shuffling by batch.
    """
    aggregated_df = (
        with_features(silver_df)
        .groupingSets([[group_by, "domain"], [group_by]], group_by, "domain")
        .agg(
            (grouping("domain") == 1).alias("is_total"),
            F.count("*").alias("total_documents"),
            avg("int_score").alias("avg_educational_score"),
        )
    )
    rank_window = Window.partitionBy(group_by).orderBy(
        desc("is_total"), *gold_sort_order()
    )
    batch_total = F.max("total_documents").over(Window.partitionBy(group_by))
    return (
        aggregated_df.filter(col("total_documents") >= min_documents)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n + 1)
        .select(
            group_by,
            (col("position") - 1).alias("domain_rank"),
            "domain",
            "total_documents",
            "avg_educational_score",
            (col("total_documents") / batch_total).alias(f"{group_by}_share"),
        )
        .filter(col("domain_rank") > 0)
    )


def compute_corpus_rollup(silver_df: DataFrame) -> DataFrame:
    """Roll up the profile by crawl batch and language, by batch, and overall (even if empty)."""
    null_string = lit(None).cast("string")
    dump, language = col("dump"), col("language")
    totals_df = aggregate_totals(silver_df, "dump", "language").select(
        records(
            [
                {"level": "dump_language", "dump": dump, "language": language},
                {"level": "dump", "dump": dump, "language": null_string},
                {"level": "corpus", "dump": null_string, "language": null_string},
            ]
        ),
        *TOTAL_COLUMNS,
    )
    zero_row = ("corpus", None, None, *[0] * len(TOTAL_COLUMNS))
    totals_df = totals_df.union(
        create_literal_df(silver_df.sparkSession, [zero_row], totals_df.schema)
    )
    return roll_up_totals(totals_df, "level", "dump", "language").select(
        "level",
        "dump",
        "language",
        "documents",
        col("tokens").alias("total_tokens"),
        zero_if_null(try_divide("tokens", "texts")).alias("avg_tokens_per_doc"),
        *drift_metrics_from_totals(),
    )


def compute_token_percentiles(
    silver_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of each domain's token counts.

    Percentiles come from a histogram, so each domain's window partition has one row per distinct
    token count, regardless of its number of documents.
    """
    tokens = col("approx_tokens")
    histogram_df = (
        with_features(silver_df)
        .groupBy("domain", tokens)
        .agg(F.count("*").alias("rows"))
    )
    domain_window = Window.partitionBy("domain")
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": F.sum("rows").over(domain_window.orderBy(tokens)),
            "all": F.sum("rows").over(domain_window),
        }
    )
    percentile_exprs = [
        F.min(when(col("up_to") * 100 >= col("all") * p, tokens)).alias(f"p{p}_tokens")
        for p in percentiles
    ]
    return (
        cumulative_df.filter(col("all") >= min_documents)
        .groupBy("domain")
        .agg(
            F.sum("rows").alias("total_documents"),
            F.sum(tokens * col("rows")).alias("total_tokens"),
            F.min(tokens).alias("min_tokens"),
            *percentile_exprs,
            F.max(tokens).alias("max_tokens"),
        )
    )


def build_score_matrix(
    silver_df: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Count each domain's documents by score and add its modal score (the lowest on a tie)."""
    score_counts = {
        f"score_{score}": count_if(col("int_score") == score)
        for score in range(MIN_SCORE, MAX_SCORE + 1)
    }
    counts_array = array(*score_counts)
    return (
        with_features(silver_df)
        .groupBy("domain")
        .agg(
            F.count("*").alias("total_documents"),
            *(count.alias(name) for name, count in score_counts.items()),
        )
        .filter(col("total_documents") >= min_documents)
        .withColumn(
            "modal_score",
            array_position(counts_array, array_max(counts_array)) - 1 + MIN_SCORE,
        )
    )


def reconcile_layers(gate: QualityGate, group_by: str = "dump") -> DataFrame:
    """Reconcile each batch's raw row count: dead-letter queue, gold, or domains too small for gold.

    Batch and domain counts are computed in one pass with grouping sets. A domain with a single
    accepted row carries that row's batch and is attributed to it, so no join is needed.
    """
    validated_df = gate.rows.select(
        group_by, url_domain("url").alias("domain"), gate.is_accepted.alias("ok")
    )
    aggregated_df = (
        validated_df.withColumn("accepted_in", when(col("ok"), col(group_by)))
        .groupingSets([[group_by], ["domain"]], group_by, "domain")
        .agg(
            (grouping("domain") == 1).alias("is_batch"),
            F.count("*").alias("rows"),
            count_if("ok").alias("accepted"),
            F.max("accepted_in").alias("accepted_in"),
        )
    )
    is_batch = col("is_batch")
    bronze_count = sum_if(is_batch, "rows")
    silver_count = sum_if(is_batch, "accepted")
    singleton_count = count_if(~is_batch)
    return (
        aggregated_df.filter(is_batch | (col("accepted") == 1))
        .groupBy(
            when(is_batch, col(group_by)).otherwise(col("accepted_in")).alias(group_by)
        )
        .agg(
            bronze_count.alias("bronze_rows"),
            silver_count.alias("silver_rows"),
            (bronze_count - silver_count).alias("dlq_rows"),
            (silver_count - singleton_count).alias("gold_documents"),
            singleton_count.alias("lone_documents"),
        )
    )


def calibrate_token_estimate(
    silver_df: DataFrame, group_by: str = "language"
) -> DataFrame:
    """Fit a per-group linear regression of the source's ``token_count`` on ``approx_tokens``.

    Rows are pre-aggregated by their estimate. Residuals are then computed from the least-squares
    line, since the one-pass formula suffers catastrophic cancellation when the fit is close. A fit
    requires at least three distinct estimates.
    """
    actual_tokens = col("token_count").cast("double")
    aggregated_df = (
        silver_df.filter(col("token_count").isNotNull())
        .groupBy(group_by, approx_tokens("cleaned_text").cast("double").alias("x"))
        .agg(
            F.count("*").alias("n"),
            avg(actual_tokens).alias("y"),
            var_pop(actual_tokens).alias("spread"),
        )
    )
    n, x, y = col("n"), col("x"), col("y")
    window = Window.partitionBy(group_by)
    with_means_df = aggregated_df.withColumns(
        {
            "mean_x": F.sum(n * x).over(window) / F.sum(n).over(window),
            "mean_y": F.sum(n * y).over(window) / F.sum(n).over(window),
        }
    )
    dx, dy = x - col("mean_x"), y - col("mean_y")
    ols_slope = try_divide(
        F.sum(n * dx * dy).over(window), F.sum(n * dx * dx).over(window)
    )
    fitted_df = with_means_df.withColumn(
        "slope", when(F.count("*").over(window) >= 3, ols_slope)
    )
    slope = col("slope")

    def compute_rmse(residual: Column) -> Column:
        return sqrt(F.sum(n * (residual * residual + col("spread"))) / F.sum(n))

    uncalibrated_rmse = compute_rmse(y - x)
    calibrated_rmse = compute_rmse(dy - slope * dx)
    return fitted_df.groupBy(group_by).agg(
        F.sum(n).alias("training_rows"),
        F.max(slope).alias("slope"),
        F.max(col("mean_y") - slope * col("mean_x")).alias("intercept"),
        # Cap at the uncalibrated RMSE, which rounding error could exceed when the fit is y = x.
        when(calibrated_rmse > uncalibrated_rmse, uncalibrated_rmse)
        .otherwise(calibrated_rmse)
        .alias("rmse"),
        uncalibrated_rmse.alias("uncalibrated_rmse"),
    )
