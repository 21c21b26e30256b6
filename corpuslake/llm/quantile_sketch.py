"""Mergeable quantile sketches of non-negative values (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a set of rows that count values in buckets of geometrically increasing width. Merging
sums the counts, which is lossless and order-independent, so quantiles do not depend on how the data
was partitioned. Quantile estimates have a relative error of at most 1%.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Lower than the bucket of any positive double, and low enough that its value underflows to 0.
_ZERO_BUCKET = -100_000


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of ``value_col`` per group, as ``group_cols``, ``bucket`` and ``count``."""
    bucket = coalesce(
        ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)), lit(_ZERO_BUCKET)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, to roll up finer groups or combine several batches."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's ``count`` of values and a quantile column per named probability.

    A quantile is the smallest value whose cumulative fraction is at least that probability.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = (
        2
        * F.pow(lit(_BUCKET_GROWTH_FACTOR), col("bucket"))
        / (1 + _BUCKET_GROWTH_FACTOR)
    )
    estimates = (
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    ranked = sketches.withColumn("reached", cumulative_fraction)
    return ranked.groupBy(*group_cols).agg(F.sum("count").alias("count"), *estimates)
