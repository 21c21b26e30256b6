"""Queries for file layout and retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from corpuslake.functions import char_length
from corpuslake.operators import storage
from corpuslake.plans.layout import with_file_numbers, write_clustered
from corpuslake.queries.inputs import (
    EXPORTED_AT,
    HISTORY,
    LAKE_OBJECTS,
    accepted,
    load,
    create_scratch_lakehouse,
)

_OBJECTS = """(
    SELECT *, regexp_extract(object_path, '(?s)^(.*)/', 1) AS folder,
        string_split(object_path, '/')[-1] AS name
    FROM lake_objects)"""


def cluster_by_score(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """Write silver clustered by score and ID, and return each row with its file number."""
    silver = create_scratch_lakehouse(spark).silver
    write_clustered(accepted(spark, data_dir), silver, files)
    length_col = char_length("cleaned_text").alias("char_length")
    return with_file_numbers(silver).select("id", "int_score", length_col, "file_no")


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report small files per lake folder and how many files compaction would save."""
    return storage.small_file_report(load(spark, data_dir, LAKE_OBJECTS))


SMALL_FILES_SQL = f"""
SELECT folder, count(*) AS data_files, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 134217728) AS small_files,
    coalesce(sum(size_bytes) FILTER (size_bytes < 134217728), 0)::BIGINT AS small_bytes,
    if(small_files = 0, 0, greatest(1, ceil(small_bytes / 134217728)))::BIGINT AS packed_files,
    small_files - packed_files AS files_saved
FROM {_OBJECTS} WHERE suffix(name, '.parquet') AND name[1] NOT IN ('.', '_') GROUP BY folder
"""


def retention_filter(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORTED_AT,
    max_age: timedelta = storage.RETENTION,
) -> DataFrame:
    """Return the bronze rows that landed within the retention period."""
    retained_df = storage.filter_by_retention(
        load(spark, data_dir, HISTORY), "landed_at", max_age, now
    )
    length_col = char_length("text").alias("raw_length")
    return retained_df.select(
        "id", "url", "int_score", "shard", "landed_at", length_col
    )


RETAINED_ROWS_SQL = """
SELECT id, url, int_score, shard, timezone('UTC', landed_at) AS landed_at,
    length(text) AS raw_length
FROM bronze_docs WHERE bronze_docs.landed_at > TIMESTAMPTZ '2026-01-29 00:00:00+00'
"""


def retention_expired_objects(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORTED_AT,
    max_age: timedelta = storage.RETENTION,
) -> DataFrame:
    """Report what a bucket-wide lifecycle rule would delete and the tables left incomplete."""
    return storage.build_expiry_report(
        load(spark, data_dir, LAKE_OBJECTS), max_age, now
    )


EXPIRED_OBJECTS_SQL = f"""
SELECT folder, string_split(folder, '/')[1] AS layer,
    count(*) FILTER (expired) AS expired_objects,
    coalesce(sum(size_bytes) FILTER (expired), 0)::BIGINT AS expired_bytes,
    count(*) FILTER (NOT expired) AS kept_objects,
    coalesce(sum(size_bytes) FILTER (NOT expired), 0)::BIGINT AS kept_bytes,
    min(expires_at) FILTER (NOT expired) AS next_expiry,
    CASE WHEN expired_objects = 0 THEN 'intact' WHEN kept_objects = 0 THEN 'emptied'
        ELSE 'partial' END AS outcome
FROM (
    SELECT *, timezone('UTC', created_at) + INTERVAL 72 HOURS AS expires_at,
        expires_at <= TIMESTAMP '2026-02-01 00:00:00' AS expired
    FROM {_OBJECTS})
GROUP BY folder
"""
