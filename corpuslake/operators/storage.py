"""Read-only retention and small-file reports.

``objects_df`` is a bucket listing with ``object_path``, ``size_bytes`` and ``created_at`` columns.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    substring_index,
    when,
)

from corpuslake.functions import (
    ceil_div,
    object_folder,
    object_name,
    run_timestamp,
    shift,
    sum_if,
)

# Retention period for raw data and target file size for compaction.
RETENTION = timedelta(days=3)
TARGET_FILE_BYTES = 128 * 1024 * 1024


def filter_by_retention(
    df: DataFrame,
    timestamp_col: str = "landed_at",
    max_age: timedelta = RETENTION,
    now: datetime | None = None,
) -> DataFrame:
    """Return rows newer than ``max_age``. The constant cutoff allows predicate pushdown."""
    return df.filter(_is_within_retention(timestamp_col, max_age, now))


def build_expiry_report(
    objects_df: DataFrame, max_age: timedelta = RETENTION, now: datetime | None = None
) -> DataFrame:
    """Report what a bucket lifecycle rule would delete per folder, flagging partial deletions."""
    is_retained = _is_within_retention("created_at", max_age, now)
    outcome = (
        when(col("expired_objects") == 0, "intact")
        .when(col("kept_objects") == 0, "emptied")
        .otherwise("partial")
    )
    return (
        objects_df.withColumn("folder", object_folder("object_path"))
        .groupBy("folder")
        .agg(
            substring_index("folder", "/", 1).alias("layer"),
            count_if(~is_retained).alias("expired_objects"),
            sum_if(~is_retained, "size_bytes").alias("expired_bytes"),
            count_if(is_retained).alias("kept_objects"),
            sum_if(is_retained, "size_bytes").alias("kept_bytes"),
            shift(F.min(when(is_retained, col("created_at"))), max_age).alias(
                "next_expiry"
            ),
        )
        .withColumn("outcome", outcome)
    )


def small_file_report(
    objects_df: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Report how many Parquet data files small-file compaction would eliminate per folder."""
    file_name = object_name("object_path")
    is_data = (
        file_name.endswith(".parquet")
        & ~file_name.startswith(".")
        & ~file_name.startswith("_")
    )
    is_small = col("size_bytes") < target_bytes
    compacted_count = greatest(ceil_div(col("small_bytes"), target_bytes), lit(1))
    return (
        objects_df.filter(is_data)
        .groupBy(object_folder("object_path").alias("folder"))
        .agg(
            count("*").alias("data_files"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(is_small).alias("small_files"),
            sum_if(is_small, "size_bytes").alias("small_bytes"),
        )
        .withColumn(
            "packed_files", when(col("small_files") > 0, compacted_count).otherwise(0)
        )
        .withColumn("files_saved", col("small_files") - col("packed_files"))
    )


def _is_within_retention(
    timestamp_col: str, max_age: timedelta, now: datetime | None
) -> Column:
    return col(timestamp_col) > shift(run_timestamp(now), -max_age)
