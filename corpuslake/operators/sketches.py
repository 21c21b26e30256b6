"""Approximate aggregations with bounded error, based on fixed-size sketches or sampling.

Each scan task builds its own sketches. They are pre-merged in buckets so that no single task
has to merge all the sketches of a large scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    substr,
    when,
    xxhash64,
)

from corpuslake.functions import char_length, records, url_domain

# A KLL sketch of this size has a rank error below 0.07% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096
# 2**14 registers give a relative standard error of about 0.8%.
_DISTINCT_PRECISION = 14
# A frequent-items sketch with m counters overcounts by less than this factor times rows / m.
_OVERCOUNT_FACTOR = 3.5
_MERGE_BUCKETS = 64


def estimate_length_quantiles(
    silver: DataFrame,
    by: str = "dump",
    percentiles: Sequence[int] = (1, 10, 50, 90, 99),
) -> DataFrame:
    """Estimate text length percentiles per batch and for the corpus, without interpolation."""
    sketch = kll_sketch_agg_bigint("length", _QUANTILE_SKETCH_SIZE)
    ranks = lit([p / 100 for p in percentiles])
    quantiles = kll_sketch_get_quantile_bigint(kll_merge_agg_bigint("sketch"), ranks)
    return (
        silver.select(
            by, char_length("cleaned_text").alias("length"), _merge_bucket_id()
        )
        .groupBy(by, "lane")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .rollup(by)
        .agg(
            _grouping_scope(by), F.sum("rows").alias("rows"), quantiles.alias("lengths")
        )
        .select(
            "scope",
            by,
            records(
                {
                    "percentile": p,
                    "documents": col("rows"),
                    "char_length": col("lengths")[i],
                }
                for i, p in enumerate(percentiles)
            ),
        )
    )


def estimate_distinct_counts(silver: DataFrame, by: str = "dump") -> DataFrame:
    """Estimate distinct ids, URLs and domains per batch, merging the sketches for the corpus."""
    metric_cols = {
        "distinct_ids": col("id"),
        "distinct_urls": col("url"),
        "distinct_domains": col("domain"),
    }

    def build_sketch(value: Column) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        return hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _DISTINCT_PRECISION
        )

    return (
        silver.select(
            by, "id", "url", url_domain("url").alias("domain"), _merge_bucket_id()
        )
        .groupBy(by, "lane")
        .agg(
            count("*").alias("rows"),
            *(build_sketch(v).alias(name) for name, v in metric_cols.items()),
        )
        .rollup(by)
        .agg(
            _grouping_scope(by),
            F.sum("rows").alias("documents"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_cols
            ),
        )
        .select("scope", by, "documents", *metric_cols)
    )


def find_heavy_hitter_domains(
    silver: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all domains with at least ``share`` of the rows, and none below ``share - error``.

    Counts come from a Misra-Gries sketch and are within ``error`` times the row count for any input
    order. The long tail is never shuffled: each task emits one sketch, merged in two stages.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    num_counters = lit(math.ceil(_OVERCOUNT_FACTOR / (error / 2)))
    max_candidates = lit(math.ceil(1 / (share - error)))
    # The sketch stores plain strings; the prefix distinguishes null from empty domains.
    item = coalesce(concat(lit("="), url_domain("url")), lit("null"))
    merged_df = (
        silver.select(item.alias("item"), _merge_bucket_id())
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", "item", num_counters).alias(
                "sketch"
            ),
        )
        .groupBy(lit("corpus"))
        .agg(
            F.sum("rows").alias("corpus_documents"),
            call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
        )
    )
    estimates = inline(call_function("approx_top_k_estimate", "sketch", max_candidates))
    return (
        merged_df.select("corpus_documents", estimates)
        .filter(col("count") >= col("corpus_documents") * (share - error / 2))
        .select(
            when(col("item") != "null", substr("item", lit(2))).alias("domain"),
            col("count").alias("estimated_documents"),
            "corpus_documents",
        )
    )


def sample_stored_rows(
    parquet_df: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Deterministically sample each row of a Parquet scan with probability ``fraction``.

    Sampling hashes the file name and row index. Unlike ``sample()``, it does not depend on how
    the scan is partitioned, and unlike a content hash, it samples duplicates independently.
    """
    location_cols = (
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    )
    normalized_hash = xxhash64(lit(seed), *location_cols) / 2.0**64 + 0.5
    return parquet_df.filter(normalized_hash <= fraction)


def _merge_bucket_id() -> Column:
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def _grouping_scope(by: str) -> Column:
    return when(grouping(by) == 1, "corpus").otherwise(by).alias("scope")
