"""Order-dependent operations that avoid processing a whole table or hot key in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.scratch import materialize

# The low 33 bits of monotonically_increasing_id() hold the row's position within its partition.
_ROW_POSITION_MASK = 2**33 - 1


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls lowest).

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before
    the shuffle. Ties are broken by the remaining columns, provided all of them are orderable.
    """
    sort_columns = _get_sort_columns(df, key, order_by)
    if _is_orderable(df):
        latest_row = F.max(struct(*sort_columns))
    else:
        latest_row = max_by(struct(*sort_columns), struct(*order_by))
    return (
        df.groupBy(key)
        .agg(latest_row.alias("_row"))
        .select(key, "_row.*")
        .select(*df.columns)
    )


def version_sort_key(df: DataFrame, key: str, order_by: Sequence[str]) -> Column:
    """Return the sort key that :func:`get_latest_per_key` maximizes."""
    return struct(
        *(_get_sort_columns(df, key, order_by) if _is_orderable(df) else order_by)
    )


def _get_sort_columns(df: DataFrame, key: str, order_by: Sequence[str]) -> list[str]:
    return [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]


def _is_orderable(df: DataFrame) -> bool:
    return not any(
        "map<" in data_type or "variant" in data_type for _, data_type in df.dtypes
    )


def compute_running_totals(
    df: DataFrame, sort_order: Sequence[Column], **measures: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add inclusive running totals of integer measures, and also return the grand totals.

    Rows are range-partitioned by ``sort_order`` and summed within each partition. Only one
    subtotal row per partition is collected, to compute the partition offsets. Tied rows are
    accumulated one at a time, in arbitrary order.
    """
    measures_df = df.withColumns(
        {name: measure.cast("bigint") for name, measure in measures.items()}
    )
    # Range boundaries are sampled, so materialize to keep them stable across both reads.
    partitioned_df = materialize(
        measures_df.repartitionByRange(*sort_order).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    totals = dict.fromkeys(measures, 0)
    offset_rows = []
    for subtotal in sorted(subtotals_df.collect()):
        offset_rows.append((subtotal["_range"], *totals.values()))
        totals = {name: total + subtotal[name] for name, total in totals.items()}
    schema = ", ".join(["_range int", *(f"_before_{name} bigint" for name in measures)])
    offsets_df = create_literal_df(df.sparkSession, offset_rows, schema)

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    cumulative_df = partitioned_df.join(broadcast(offsets_df), "_range").withColumns(
        running_totals
    )
    return cumulative_df.drop(*offsets_df.columns), totals


def limit_ordered_rows(df: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last, for reproducible reruns.

    A first pass over only the leading sort column finds the cutoff value. The cutoff filter is
    pushed down to the scan, so the text of later rows is never sorted or shuffled.
    """
    sort_order = [asc_nulls_last(name) for name in order_by]
    leading_column = col(order_by[0])
    smallest_values_df = _two_stage_limit(
        df.select(leading_column).dropna(), sort_order[:1], limit
    )
    row_count, cutoff = smallest_values_df.agg(
        count("*"), F.max(leading_column)
    ).first()
    if row_count == limit:
        df = df.filter(leading_column <= lit(cutoff))
    return _two_stage_limit(df, sort_order, limit).repartition(*order_by)


def _two_stage_limit(
    df: DataFrame, sort_order: Sequence[Column], limit: int
) -> DataFrame:
    """Run ``orderBy().limit()`` in two stages, so no task merges every partition's top rows."""
    num_merge_partitions = math.isqrt(df.rdd.getNumPartitions()) + 1
    row_position = monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK)
    local_top_df = df.sortWithinPartitions(*sort_order).filter(row_position < limit)
    return (
        local_top_df.repartition(num_merge_partitions).orderBy(*sort_order).limit(limit)
    )
