"""End-to-end queries that run every pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from corpuslake.functions import url_domain
from corpuslake.plans.deliveries import admit_delivery
from corpuslake.plans.end_to_end import run_lakehouse
from corpuslake.plans.gold import build_gold
from corpuslake.queries import sql
from corpuslake.queries.inputs import (
    DELIVERY,
    HISTORY,
    create_refined_lakehouse,
    table_path,
    create_scratch_lakehouse,
)


def lakehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on an empty lakehouse and return each stage's row count and status."""
    return run_lakehouse(
        create_scratch_lakehouse(spark, "PROD"), table_path(data_dir, HISTORY)
    )


STAGE_SUMMARY_SQL = f"""
SELECT 1 AS stage_no, 'land' AS stage, count(*) AS row_count, 'SUCCESS' AS status FROM bronze_docs
UNION ALL SELECT 2, 'refine', count(*), 'SUCCESS' FROM {sql.silver()}
UNION ALL SELECT 3, 'compact', count(*), 'SUCCESS' FROM {sql.silver()}
UNION ALL SELECT 4, 'profile', count(*), 'SUCCESS' FROM {sql.gold()}
UNION ALL SELECT 5, 'drift_gate', if({sql.is_healthy()}, count(*), 0),
    if({sql.is_healthy()}, 'SUCCESS', 'BREACH') FROM {sql.gold()}
"""


def lakehouse_admit_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery twice on top of historical data and count rows per domain and layer."""
    lake = create_refined_lakehouse(spark, data_dir)
    build_gold(lake)
    for _ in range(2):
        admit_delivery(lake, table_path(data_dir, DELIVERY))

    layers = {
        "bronze_rows": lake.bronze,
        "silver_rows": lake.silver,
        "dlq_rows": lake.dead_letters,
        "held_rows": lake.held_shards,
    }
    combined_df = gold_df = lake.gold.read()
    for name, table in layers.items():
        layer_df = table.read().select(
            url_domain("url").alias("domain"), lit(name).alias("layer")
        )
        combined_df = combined_df.unionByName(layer_df, allowMissingColumns=True)
    return combined_df.groupBy("domain").agg(
        *(count_if(col("layer") == name).alias(name) for name in layers),
        *(F.max(name).alias(name) for name in gold_df.columns[1:]),
    )


ADMITTED_LAYERS_SQL = f"""
WITH admitted AS (
    SELECT shard
    FROM (SELECT shard, {sql.DRIFT_METRICS} FROM {sql.with_validation_columns("bronze_incoming")} GROUP BY shard)
    WHERE {sql.MEETS_THRESHOLDS}),
stored AS (
    SELECT *, true AS landed FROM bronze_docs WHERE shard NOT IN (FROM admitted)
    UNION ALL SELECT *, shard IN (FROM admitted) FROM bronze_incoming)
SELECT domain, count(*) FILTER (landed) AS bronze_rows,
    count(*) FILTER (landed AND ok) AS silver_rows, bronze_rows - silver_rows AS dlq_rows,
    count(*) - bronze_rows AS held_rows, if(silver_rows >= 2, silver_rows, NULL) AS total_documents,
    if(silver_rows >= 2, avg(tokens) FILTER (landed AND ok), NULL) AS avg_tokens_per_doc,
    if(silver_rows >= 2, avg(int_score) FILTER (landed AND ok), NULL) AS avg_educational_score
FROM {sql.with_validation_columns("stored")} GROUP BY domain
"""
