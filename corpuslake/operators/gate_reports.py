"""Single-pass reports on the impact of the quality gate and the sources of rejected rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from corpuslake.functions import (
    approx_tokens,
    char_length,
    records,
    url_domain,
    zero_if_null,
)
from corpuslake.operators.drift import DEFAULT_DRIFT_THRESHOLDS, Floor, meets_floors
from corpuslake.operators.gate import (
    MAX_SCORE,
    MIN_SCORE,
    QualityGate,
    all_of,
    standard_failure_conditions,
)
from corpuslake.schemas import REQUIRED_COLUMNS
from corpuslake.sources.literals import create_literal_df


def profile_nulls(
    bronze_df: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    group_by: str = "shard",
) -> DataFrame:
    """Count null and empty-string values in the raw data, per group and column."""
    string_columns = {
        name for name, data_type in bronze_df.dtypes if data_type == "string"
    }
    column_stats = records(
        {
            "column_name": name,
            "row_count": count("*"),
            "null_count": count_if(col(name).isNull()),
            "empty_count": count_if(
                col(name) == "" if name in string_columns else lit(False)
            ),
        }
        for name in columns
    )
    missing_count = col("null_count") + col("empty_count")
    return (
        bronze_df.groupBy(group_by)
        .agg(column_stats)
        .withColumn("missing_share", missing_count / col("row_count"))
        .withColumn("all_missing", missing_count == col("row_count"))
    )


def compute_rule_impact(gate: QualityGate) -> DataFrame:
    """Count each rule's outcomes, the rows only it rejects, and the rows remaining after it."""
    rule_columns = [f"rule_{index}" for index in range(len(gate.rules))]
    results_df = gate.rows.select(*(rule.holds for rule in gate.rules)).toDF(
        *rule_columns
    )
    passes = [col(name).eqNullSafe(True) for name in rule_columns]
    return results_df.agg(
        records(
            {
                "rule_no": i + 1,
                "rule_name": rule.name,
                "passed": count_if(passes[i]),
                "failed": count_if(~col(rule_columns[i])),
                "unknown": count_if(col(rule_columns[i]).isNull()),
                "sole_cause": count_if(
                    all_of([*passes[:i], ~passes[i], *passes[i + 1 :]])
                ),
                "remaining": count_if(all_of(passes[: i + 1])),
            }
            for i, rule in enumerate(gate.rules)
        )
    )


def reject_rates_by_domain(gate: QualityGate) -> DataFrame:
    """Return the reject rate and standard failure counts for each domain with rejected rows."""
    rejected_count = count_if(gate.is_rejected)
    return (
        gate.rows.groupBy(url_domain("url").alias("domain"))
        .agg(
            count("*").alias("row_count"),
            rejected_count.alias("rejected"),
            (rejected_count / count("*")).alias("reject_rate"),
            *(
                count_if(condition).alias(name)
                for name, condition in standard_failure_conditions().items()
            ),
        )
        .filter(col("rejected") > 0)
    )


def sweep_thresholds(
    normalized_df: DataFrame,
    min_lengths: Sequence[int] = (100, 200, 500, 1000),
    min_scores: Sequence[int] = range(MIN_SCORE, MAX_SCORE + 1),
    drift_thresholds: Sequence[Floor] = DEFAULT_DRIFT_THRESHOLDS,
) -> DataFrame:
    """Summarize the rows each pair of gate thresholds would accept, and check them for drift.

    Each document is counted once, by its score and the highest length threshold it passes.
    Only those few aggregates are then exploded across the threshold pairs they satisfy.
    """
    lengths = sorted(set(min_lengths))
    scores = sorted(set(min_scores))
    is_eligible = col("id").isNotNull() & col("int_score").between(scores[0], MAX_SCORE)
    metrics_df = normalized_df.filter(is_eligible).select(
        "int_score",
        char_length("cleaned_text").alias("chars"),
        approx_tokens("cleaned_text").alias("tokens"),
    )
    length_bucket = coalesce(
        *(when(col("chars") > length, length) for length in reversed(lengths))
    )
    totals_df = metrics_df.groupBy(length_bucket.alias("band"), "int_score").agg(
        count("*").alias("rows"),
        F.sum("tokens").alias("tokens"),
        F.sum("chars").alias("chars"),
    )
    zero_rows = ((length, score, 0, 0, 0) for length, score in product(lengths, scores))
    totals_df = totals_df.union(
        create_literal_df(normalized_df.sparkSession, zero_rows, totals_df.schema)
    )

    def mean_per_document(total: Column | str) -> Column:
        return zero_if_null(try_divide(F.sum(total), F.sum("rows")))

    return (
        totals_df.withColumn("min_length", explode(lit(lengths)))
        .withColumn("min_score", explode(lit(scores)))
        .filter(
            (col("band") >= col("min_length")) & (col("int_score") >= col("min_score"))
        )
        .groupBy("min_length", "min_score")
        .agg(
            F.sum("rows").alias("documents"),
            F.sum("tokens").alias("total_tokens"),
            mean_per_document(col("int_score") * col("rows")).alias("avg_quality"),
            mean_per_document("chars").alias("avg_char_length"),
        )
        .withColumn("meets_floors", meets_floors(drift_thresholds))
    )
