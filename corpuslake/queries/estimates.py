"""Fast approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from corpuslake.operators import sketches
from corpuslake.operators.drift import compute_corpus_profile, meets_floors
from corpuslake.operators.gate import gate
from corpuslake.queries.inputs import (
    accepted,
    read_accepted_lazily,
    load,
    report_per_batch,
)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document length percentiles per crawl dump and for the whole corpus."""
    return sketches.estimate_length_quantiles(accepted(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID, URL and domain counts per crawl dump and for the whole corpus."""
    return sketches.estimate_distinct_counts(read_accepted_lazily(spark, data_dir))


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the domains that each account for at least 0.5% of silver."""
    return sketches.find_heavy_hitter_domains(read_accepted_lazily(spark, data_dir))


def approx_drift_check(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate drift metrics for the historical and incoming batches, sampling before cleaning."""

    def estimate_drift_metrics(table: str) -> DataFrame:
        sample_df = sketches.sample_stored_rows(load(spark, data_dir, table), fraction)
        profile_df = compute_corpus_profile(gate(sample_df).accepted).withColumn(
            "passed", meets_floors()
        )
        return profile_df.withColumnRenamed("documents", "sampled_documents")

    return report_per_batch(estimate_drift_metrics)
