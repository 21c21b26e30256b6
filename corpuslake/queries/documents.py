"""Document-level queries on silver: key uniqueness checks and update jobs."""

from dataclasses import replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from corpuslake.functions import char_length, sum_if
from corpuslake.operators.changes import (
    get_incoming_shards,
    document_changes,
    find_duplicate_keys,
)
from corpuslake.operators.gate import gate
from corpuslake.operators.lookups import broadcast_if_small
from corpuslake.operators.revisions import with_original_score
from corpuslake.plans.deliveries import backfill
from corpuslake.plans.layout import compact
from corpuslake.plans.refine import refine
from corpuslake.plans.updates import apply_score_revisions
from corpuslake.plans.upsert import upsert
from corpuslake.queries import sql
from corpuslake.queries.inputs import (
    DELIVERY,
    HISTORY,
    SCORE_REVISIONS,
    read_accepted_lazily,
    load,
    create_refined_lakehouse,
    table_path,
    create_scratch_lakehouse,
)
from corpuslake.sources import ParquetFolder
from corpuslake.sources.literals import create_literal_df
from corpuslake.sources.scratch import materialize


def silver_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids among accepted rows, flagging those whose rows conflict."""
    return find_duplicate_keys(read_accepted_lazily(spark, data_dir))


KEY_VIOLATIONS_SQL = f"""
SELECT id, count(*) AS row_count, count(DISTINCT shard) AS shards,
    count(DISTINCT row(url, int_score, cleaned_text)) AS versions, versions > 1 AS conflicting
FROM {sql.silver()} GROUP BY id HAVING row_count > 1
"""


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that the delivery would add, remove or change."""
    delivery = load(spark, data_dir, DELIVERY)
    shards = get_incoming_shards(delivery)
    return document_changes(
        read_accepted_lazily(spark, data_dir), gate(delivery).accepted, shards
    )


_CONTENT_AGGREGATES = (
    "id, count(*) AS n, list_sort(list(row(url, int_score, cleaned_text))) AS contents"
)

DOCUMENT_CHANGES_SQL = f"""
SELECT id, CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after
FROM (SELECT {_CONTENT_AGGREGATES} FROM {sql.silver()} GROUP BY id) b
FULL JOIN (SELECT {_CONTENT_AGGREGATES} FROM {sql.silver(sql.BRONZE_AFTER_DELIVERY)} GROUP BY id) a USING (id)
WHERE b.contents IS DISTINCT FROM a.contents
"""


def refine_redelivered_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and refine history, backfill the delivery, and return each shard's action and counts."""
    lake = create_refined_lakehouse(spark, data_dir)
    actions = backfill(lake, table_path(data_dir, DELIVERY))
    in_silver = col("destination") == "silver"
    shard_totals = (
        lake.refined("shard", char_length("cleaned_text").alias("chars"))
        .groupBy("shard")
        .agg(
            count_if(in_silver).alias("accepted"),
            count_if(~in_silver).alias("rejected"),
            sum_if(in_silver, "chars").alias("total_chars"),
        )
    )
    return actions.join(shard_totals, "shard", "left").fillna(0)


BACKFILLED_SHARDS_SQL = f"""
SELECT shard,
    CASE WHEN shard NOT IN (SELECT shard FROM bronze_incoming) THEN 'kept'
        WHEN shard NOT IN (SELECT shard FROM bronze_docs) THEN 'added'
        ELSE 'replaced' END AS action,
    count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
    coalesce(sum(chars) FILTER (ok), 0)::BIGINT AS total_chars
FROM {sql.with_validation_columns(sql.BRONZE_AFTER_DELIVERY)} GROUP BY shard
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert history and then the delivery, keeping each id's most recently crawled version."""
    lake = create_scratch_lakehouse(spark)
    for batch in (HISTORY, DELIVERY):
        upsert(lake, load(spark, data_dir, batch))
    silver_df = lake.silver.read()
    return silver_df.select(
        "id", "url", "int_score", "cleaned_text", "crawled_at", "landed_at"
    )


NEWEST_DOCUMENTS_SQL = f"""
SELECT id, url, int_score, cleaned_text, timezone('UTC', crawled_at) AS crawled_at,
    timezone('UTC', landed_at) AS landed_at
FROM {sql.silver(sql.BOTH_BATCHES)}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC NULLS LAST, landed_at DESC,
    int_score DESC, cleaned_text DESC, url DESC NULLS LAST) = 1
"""


def silver_apply_score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving scores to silver and return each remaining row's old and new score."""
    lake = create_refined_lakehouse(spark, data_dir)
    revisions = load(spark, data_dir, SCORE_REVISIONS)
    apply_score_revisions(lake, revisions)

    silver_df = with_original_score(lake.silver.read())
    revised_ids = broadcast_if_small(
        revisions.select("id", lit(True).alias("revised")).distinct()
    )
    return silver_df.join(revised_ids, "id", "left").select(
        "id",
        "shard",
        col("original_score").alias("previous_score"),
        "int_score",
        col("revised").isNotNull().alias("revised"),
    )


REVISED_SCORES_SQL = f"""
SELECT id, shard, s.int_score AS previous_score, coalesce(revised_score, s.int_score) AS int_score,
    r.revised IS NOT NULL AS revised
FROM {sql.silver()} s LEFT JOIN {sql.LATEST_REVISIONS} r USING (id)
WHERE r.revised IS NULL OR revised_score BETWEEN 0 AND 5
"""


def silver_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query per-shard totals via the catalog after registering, compacting and replacing silver."""
    lake = create_refined_lakehouse(spark, data_dir)
    table_name = f"silver_{uuid4().hex}"
    snapshots = []

    def capture_snapshot(phase: str) -> None:
        shard_totals_sql = f"""
            SELECT '{phase}' AS phase, shard, count(*) AS row_count,
                sum(length(cleaned_text)) AS total_chars, sum(int_score) AS score_sum
            FROM {table_name} GROUP BY shard"""
        snapshots.append(materialize(spark.newSession().sql(shard_totals_sql)))

    lake.silver.expose(table_name)
    capture_snapshot("named")
    compact(lake.silver)
    capture_snapshot("compacted")
    refine(replace(lake, bronze=ParquetFolder(spark, table_path(data_dir, DELIVERY))))
    capture_snapshot("replaced")
    return reduce(
        DataFrame.union, snapshots, create_literal_df(spark, [], snapshots[0].schema)
    )


CATALOG_PHASES_SQL = f"""
SELECT unnest(if(batch = 'bronze_docs', ['named', 'compacted'], ['replaced'])) AS phase, shard,
    count(*) AS row_count, sum(chars)::BIGINT AS total_chars, sum(int_score)::BIGINT AS score_sum
FROM {sql.silver(sql.BOTH_BATCHES)} GROUP BY batch, shard
"""
