"""Schema and completeness checks for incoming data before it is refined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, isnull, when

from corpuslake.operators.changes import detect_shard_changes
from corpuslake.operators.conform import compare_schemas, conform_to_schema
from corpuslake.operators.gate_reports import profile_nulls
from corpuslake.plans.refine import RefineOptions, refine
from corpuslake.queries import sql
from corpuslake.queries.inputs import (
    DELIVERY,
    HISTORY,
    OFF_SCHEMA,
    load,
    table_path,
    create_scratch_lakehouse,
)
from corpuslake.schemas import BRONZE
from corpuslake.sources import read_table


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema of the drifted export with the stored bronze schema."""
    expected_schema = read_table(spark, table_path(data_dir, HISTORY)).schema
    return compare_schemas(
        read_table(spark, table_path(data_dir, OFF_SCHEMA)), expected_schema
    )


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values in each required column, per shard."""
    return profile_nulls(load(spark, data_dir, HISTORY))


NULL_PROFILE_SQL = """
SELECT shard, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    (null_count + empty_count) / row_count AS missing_share,
    null_count + empty_count = row_count AS all_missing
FROM (
    SELECT shard, unnest(['id', 'text', 'url', 'int_score']) AS column_name,
        unnest([id, text, url, int_score::VARCHAR]) AS value
    FROM bronze_docs)
GROUP BY shard, column_name
"""


def delivery_shard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff incoming shards against stored bronze and classify each as new, identical or changed."""
    return detect_shard_changes(
        load(spark, data_dir, HISTORY), load(spark, data_dir, DELIVERY)
    )


SHARD_CHANGES_SQL = """
WITH landed AS (SELECT * EXCLUDE (landed_at) FROM bronze_docs),
delivered AS (SELECT * EXCLUDE (landed_at) FROM bronze_incoming),
counts AS (
    SELECT shard, count(*) FILTER (fate = 'kept') AS rows_kept,
        count(*) FILTER (fate = 'dropped') AS rows_dropped,
        count(*) FILTER (fate = 'added') AS rows_added
    FROM (
        SELECT shard, 'kept' AS fate FROM (FROM landed INTERSECT ALL FROM delivered)
        UNION ALL SELECT shard, 'dropped' FROM (FROM landed EXCEPT ALL FROM delivered)
        UNION ALL SELECT shard, 'added' FROM (FROM delivered EXCEPT ALL FROM landed))
    WHERE shard IN (SELECT shard FROM delivered) GROUP BY shard)
SELECT shard, CASE WHEN rows_kept + rows_dropped = 0 THEN 'new'
        WHEN rows_dropped + rows_added = 0 THEN 'identical' ELSE 'changed' END AS status,
    rows_kept, rows_dropped, rows_added
FROM counts
"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the drifted export to the bronze schema, flagging scores that fail to cast."""
    drifted_df = read_table(spark, table_path(data_dir, OFF_SCHEMA))
    return conform_to_schema(
        drifted_df, BRONZE, flag_lost={"int_score": "score_unconvertible"}
    )


CONFORMED_ROWS_SQL = r"""
SELECT id::VARCHAR AS id, text, url, parsed AS int_score, score::DOUBLE AS score, language,
    NULL::DOUBLE AS language_score, NULL::BIGINT AS token_count, dump,
    crawled_at::TIMESTAMP AS crawled_at, shard, timezone('UTC', landed_at) AS landed_at,
    raw IS NOT NULL AND parsed IS NULL AS score_unconvertible
FROM (
    SELECT *, int_score AS raw,
        try_cast(regexp_extract(raw, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT) AS parsed
    FROM bronze_offschema)
"""


def refine_mixed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine regular and schema-drifted files together and count the rows written per shard."""
    lake = create_scratch_lakehouse(
        spark, bronze=table_path(data_dir, f"{{{HISTORY},{OFF_SCHEMA}}}")
    )
    refine(lake, RefineOptions(conform_to=BRONZE))
    in_silver = col("destination") == "silver"
    return (
        lake.refined("shard", "int_score")
        .groupBy("shard")
        .agg(
            count_if(in_silver).alias("accepted"),
            count_if(~in_silver).alias("rejected"),
            count_if(~in_silver & isnull("int_score")).alias("null_scores"),
            avg(when(in_silver, col("int_score"))).alias("avg_quality"),
        )
    )


_MIXED_SCHEMA_BRONZE = f"""(
    SELECT id, text, url, int_score, shard FROM bronze_docs
    UNION ALL SELECT id, text, url, int_score, shard FROM ({CONFORMED_ROWS_SQL}))"""

MIXED_SCHEMA_COUNTS_SQL = f"""
SELECT shard, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
    count(*) FILTER (int_score IS NULL) AS null_scores, avg(int_score) FILTER (ok) AS avg_quality
FROM {sql.with_validation_columns(_MIXED_SCHEMA_BRONZE)} GROUP BY shard
"""
